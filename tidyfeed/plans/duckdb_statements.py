"""DuckDB statements of what some jobs return, over the landed tables registered as views
under their own names. They restate each result from the tables with plain SQL and share
no code with the Spark jobs, so the tests can hold each job against its statement."""

# The fuel reports that should exist per market for 2012 to 2019.
FUEL_REPORT_MANIFEST_SQL = """
WITH markets AS (SELECT DISTINCT market FROM fuel_pages),
years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2012, 2020)),
products AS (SELECT * FROM (VALUES ('Unleaded'), ('Midgrade'), ('Premium'), ('Diesel')) t(product)),
reports AS (SELECT * FROM (VALUES ('Retail'), ('Retail excl tax'), ('Wholesale')) t(report)),
frequencies AS (SELECT * FROM (VALUES ('Daily'), ('Weekly'), ('Monthly')) t(frequency))
SELECT 'https://fuelprices.example.org/reports/' || market || '/' || year || '/' || lower(product) || '-'
       || replace(lower(report), ' ', '-') || '-' || lower(frequency) || '-' || year || '.htm' AS url,
       market, product, report, frequency, year
FROM markets, years, products, reports, frequencies
WHERE year >= 2016
   OR NOT ((frequency = 'Daily' AND report IN ('Retail', 'Retail excl tax'))
           OR (report = 'Wholesale' AND product = 'Midgrade'))
"""

# Manifest reports with no successful fetch of their url.
FUEL_PENDING_REPORTS_SQL = f"""
SELECT * FROM ({FUEL_REPORT_MANIFEST_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM fuel_pages p WHERE p.url = m.url AND p.status = 200)
"""

# The first five manifest reports in natural order.
FUEL_MANIFEST_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY market, year,
         list_position(['Unleaded', 'Midgrade', 'Premium', 'Diesel'], product),
         list_position(['Retail', 'Retail excl tax', 'Wholesale'], report),
         list_position(['Daily', 'Weekly', 'Monthly'], frequency)) - 1 AS INTEGER) AS position,
       url, market, product, report, frequency, year
FROM ({FUEL_REPORT_MANIFEST_SQL}) m
ORDER BY position
LIMIT 5
"""

# Latest successful fetch and fetch count per url.
FUEL_LATEST_PAGES_SQL = """
WITH ok AS (
  SELECT url, page_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM fuel_pages WHERE status = 200),
n AS (SELECT url, count(*) AS fetches FROM fuel_pages GROUP BY url)
SELECT ok.url, ok.page_id, ok.fetched_at, n.fetches FROM ok JOIN n USING (url) WHERE rn = 1
"""

# Failed fetches and whether a strictly later fetch of the url succeeded.
FUEL_FETCH_ERRORS_SQL = """
SELECT e.page_id, e.url, e.status, e.fetched_at,
       EXISTS (SELECT 1 FROM fuel_pages s WHERE s.url = e.url AND s.status = 200 AND s.fetched_at > e.fetched_at) AS recovered
FROM fuel_pages e WHERE e.status <> 200
"""

# Distinct stored years.
FUEL_STORED_YEARS_SQL = "SELECT DISTINCT year FROM fuel_store"

# Latest stored date, or the early default when none is stored.
FUEL_WATERMARK_SQL = """
SELECT coalesce(max(price_date), DATE '1990-01-01') AS mark,
       CASE WHEN max(price_date) IS NULL THEN 'replace' ELSE 'append' END AS mode
FROM fuel_store
"""

# Backfill or refresh, from whether the store holds rows.
FUEL_LOAD_PLAN_SQL = """
SELECT CASE WHEN n > 0 THEN 'refresh' ELSE 'backfill' END AS mode,
       CAST(CASE WHEN n > 0 THEN 2019 ELSE 2012 END AS INTEGER) AS first_year,
       CAST(2019 AS INTEGER) AS last_year,
       n > 0 AS dedupe
FROM (SELECT count(*) AS n FROM fuel_store)
"""

# Stored rows held more than once.
FUEL_STORE_DUPLICATES_SQL = """
SELECT region, price_date, price, year, product, report, frequency, url, count(*) AS copies
FROM fuel_store
GROUP BY region, price_date, price, year, product, report, frequency, url
HAVING count(*) > 1
"""

# Route of each assay file by its grade code.
ASSAY_FILE_ROUTES_SQL = """
SELECT file_id, code,
       CASE WHEN code IN ('CNA', 'CNB', 'CNC', 'CND', 'CNE', 'CNF', 'CNG') THEN 'condensate' ELSE 'crude' END AS route
FROM (SELECT file_id, regexp_replace(regexp_extract(url, '[^/]*$'), '\\.CSV$', '') AS code
      FROM landed_files WHERE kind = 'assay')
"""

# Item counts of answered place responses.
PLACE_TRUNCATION_FLAGS_SQL = """
SELECT response_id, url, items, items >= 1000 AS truncated
FROM (SELECT response_id, url, CAST(coalesce(json_array_length(body, '$.items'), 0) AS INTEGER) AS items
      FROM api_responses WHERE endpoint = 'places' AND status = 200)
"""

# Province definitions.
PROVINCE_CODES_SQL = """
SELECT d ->> 'code' AS code, d ->> 'term' AS term, d ->> 'description' AS description
FROM (SELECT unnest(json_extract(body, '$.definitions[*]')) AS d
      FROM api_responses WHERE endpoint = 'provinces' AND status = 200)
"""

# Regular-season results in the date range.
GAME_RESULTS_SQL = """
SELECT * FROM (
  SELECT try_strptime(substr(g ->> 'gameDate', 1, 10), '%Y-%m-%d')::DATE AS game_date,
         g ->> 'teamFullName' AS team_full_name,
         CAST(g ->> 'teamId' AS BIGINT) AS team_id,
         CAST(g ->> 'wins' AS INTEGER) AS wins,
         CAST(g ->> 'losses' AS INTEGER) AS losses,
         CAST(g ->> 'otLosses' AS INTEGER) AS ot_losses,
         CAST(g ->> 'points' AS INTEGER) AS points,
         CAST(g ->> 'goalsFor' AS INTEGER) AS goals_for,
         CAST(g ->> 'goalsAgainst' AS INTEGER) AS goals_against,
         CAST(g ->> 'gameTypeId' AS INTEGER) AS game_type_id
  FROM (SELECT unnest(json_extract(body, '$.data[*]')) AS g
        FROM api_responses WHERE endpoint = 'games' AND status = 200))
WHERE game_type_id = 2 AND game_date BETWEEN DATE '2012-10-01' AND DATE '2019-06-30'
"""

# Teams per league season by points, then wins.
TEAM_STANDINGS_SQL = """
WITH r AS (
  SELECT url, try_strptime(substr(g ->> 'gameDate', 1, 10), '%Y-%m-%d')::DATE AS game_date,
         g ->> 'teamFullName' AS team_full_name, CAST(g ->> 'teamId' AS BIGINT) AS team_id,
         CAST(g ->> 'wins' AS INTEGER) AS wins, CAST(g ->> 'points' AS INTEGER) AS points,
         CAST(g ->> 'gameTypeId' AS INTEGER) AS game_type_id
  FROM (SELECT url, unnest(json_extract(body, '$.data[*]')) AS g
        FROM api_responses WHERE endpoint = 'games' AND status = 200)),
g AS (
  SELECT url, team_id, min(team_full_name) AS team_full_name, CAST(sum(points) AS BIGINT) AS points,
         CAST(sum(wins) AS BIGINT) AS wins
  FROM r WHERE game_type_id = 2 AND game_date BETWEEN DATE '2012-10-01' AND DATE '2019-06-30'
  GROUP BY url, team_id)
SELECT url, team_id, team_full_name, points, wins,
       CAST(row_number() OVER (PARTITION BY url ORDER BY points DESC, wins DESC, team_id) AS INTEGER) AS rank
FROM g
"""

# Publication date of each bulletin page beside the date in its url.
BULLETIN_PAGE_DATES_SQL = """
SELECT page_id, url,
       nullif(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]+/([^/?#]+)', 1), '') AS edition,
       try_strptime(regexp_extract(regexp_extract(html, '(?i)<time\\b[^>]*>', 0),
                                   '(?i)datetime\\s*=\\s*["'']?([0-9]{4}-[0-9]{2}-[0-9]{2})T', 1), '%Y-%m-%d')::DATE AS page_date,
       try_strptime(regexp_extract(url, '/market-prices/([0-9]+/[0-9]+/[0-9]+)', 1), '%Y/%m/%d')::DATE AS url_date
FROM bulletin_pages
"""

# Expected quarterly filings and whether a filings listing links them.
FILING_MANIFEST_SQL = """
WITH q AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2020-01-01', INTERVAL 3 MONTH)) AS d)),
m AS (
  SELECT year, quarter, year || '_MDA_q' || quarter || '.pdf' AS file_name,
         'https://investors.example.net/files/' || year || '_MDA_q' || quarter || '.pdf' AS url FROM q),
hrefs AS (
  SELECT DISTINCT unnest(regexp_extract_all(html, '<a\\b[^>]*?href\\s*=\\s*"([^"]*)"', 1)) AS href
  FROM listing_pages WHERE site = 'filings')
SELECT year, quarter, file_name, url, url IN (SELECT href FROM hrefs) AS listed FROM m
"""

# Held, failed and never fetched manifest reports per market and year.
FUEL_REPORT_COVERAGE_SQL = f"""
WITH m AS ({FUEL_REPORT_MANIFEST_SQL}),
f AS (SELECT url, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok FROM fuel_pages GROUP BY url)
SELECT market, year, count(*) AS expected,
       count(*) FILTER (WHERE ok = 1) AS held,
       count(*) FILTER (WHERE ok = 0) AS failed_only,
       count(*) FILTER (WHERE ok IS NULL) AS never_fetched,
       count(*) FILTER (WHERE ok = 1) / count(*) AS coverage
FROM m LEFT JOIN f USING (url)
GROUP BY market, year
"""
