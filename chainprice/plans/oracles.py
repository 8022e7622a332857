"""Reference SQL for the queries whose results SQL can state directly.

Every statement reads the input tables as views under their table names and
is written for DuckDB. Statements align periods by joining each series-year
to the raw rows of its own and the previous year, not by the emit-and-regroup
method of the Spark plans, so a comparison does not share the method it
checks. Products, sums and ratios are spelled out left to right with the
bridge multiplied before the division, as in the Spark expressions, so
results agree bit for bit.
"""

from __future__ import annotations

QUARTER_SLOT_MONTHS = [("s01", -1, 10), ("s02", -1, 11), ("s03", -1, 12)] + [
    (f"s{q}{k}", 0, 3 * (q - 1) + k) for q in range(1, 5) for k in range(1, 4)
]


def _on(keys: list[str], left: str, right: str) -> str:
    return " AND ".join(f"{right}.{k} IS NOT DISTINCT FROM {left}.{k}" for k in keys)


def _link0(expr: str) -> str:
    return f"coalesce(CASE WHEN isnan({expr}) THEN 0.0 ELSE {expr} END, 0.0)"


def _prod(terms: list[str]) -> str:
    out = terms[0]
    for t in terms[1:]:
        out = f"({out} * {t})"
    return out


def _sum(terms: list[str]) -> str:
    out = terms[0]
    for t in terms[1:]:
        out = f"({out} + {t})"
    return out


def _ratio(bridge: str, num_total: str, den_total: str) -> str:
    return f"CASE WHEN {den_total} = 0 THEN 0.0 ELSE ({bridge} * {num_total}) / {den_total} END"


def quarter_grid_sql(source: str, keys: list[str], value: str = "index") -> str:
    """Fifteen minimum links per series-year, by a join of series-years to raw rows."""
    k = ", ".join(keys)
    cells = ",\n    ".join(
        _link0(
            f"min(CASE WHEN r.year IS NOT DISTINCT FROM g.year + {off} AND r.month = {m} THEN r.{value} END)"
        )
        + f" AS {name}"
        for name, off, m in [(n, -1 if o else 0, m) for n, o, m in QUARTER_SLOT_MONTHS]
    )
    gk = ", ".join(f"g.{c}" for c in keys)
    return f"""
WITH src AS (SELECT {k}, year, month, {value} FROM {source}),
keys AS (
  SELECT DISTINCT {k}, year FROM src
  UNION
  SELECT DISTINCT {k}, year + 1 FROM src WHERE month BETWEEN 10 AND 12
)
SELECT {gk}, g.year,
    {cells}
FROM keys g
LEFT JOIN src r
  ON {_on(keys, 'g', 'r')}
 AND (r.year IS NOT DISTINCT FROM g.year OR r.year IS NOT DISTINCT FROM g.year - 1)
GROUP BY {gk}, g.year
"""


def quarter_index_sql(source: str, keys: list[str], value: str = "index") -> str:
    """Quarter index per series-year from the quarter grid."""
    s = [name for name, _, _ in QUARTER_SLOT_MONTHS]
    qs = []
    for q in range(4):
        a, b = s[3 * q : 3 * q + 3], s[3 * q + 3 : 3 * q + 6]
        la = [a[0], _prod(a[:2]), _prod(a)]
        lb = [b[0], _prod(b[:2]), _prod(b)]
        qs.append(_ratio(la[2], _sum(lb), _sum(la)) + f" AS q{q + 1}")
    cols = ",\n  ".join(qs)
    return f"SELECT year, {', '.join(keys)},\n  {cols}\nFROM ({quarter_grid_sql(source, keys, value)})"


def two_year_grid_sql(source: str, keys: list[str], value: str = "index") -> str:
    """Twenty-four mean links per series-year; a month -m row feeds the other year's month m."""
    k = ", ".join(keys)
    cells = []
    for m in range(1, 13):
        prev = (
            f"(r.year IS NOT DISTINCT FROM g.year - 1 AND r.month = {m}) "
            f"OR (r.year IS NOT DISTINCT FROM g.year AND r.month = -{m})"
        )
        cells.append(_link0(f"avg(CASE WHEN {prev} THEN r.{value} END)") + f" AS prev_{m:02d}")
    for m in range(1, 13):
        curr = (
            f"(r.year IS NOT DISTINCT FROM g.year AND r.month = {m}) "
            f"OR (r.year IS NOT DISTINCT FROM g.year - 1 AND r.month = -{m})"
        )
        cells.append(_link0(f"avg(CASE WHEN {curr} THEN r.{value} END)") + f" AS curr_{m:02d}")
    gk = ", ".join(f"g.{c}" for c in keys)
    body = ",\n    ".join(cells)
    return f"""
WITH src AS (SELECT {k}, year, month, {value} FROM {source}),
keys AS (
  SELECT DISTINCT {k}, year FROM src
  UNION
  SELECT DISTINCT {k}, year + 1 FROM src
)
SELECT {gk}, g.year,
    {body}
FROM keys g
LEFT JOIN src r
  ON {_on(keys, 'g', 'r')}
 AND (r.year IS NOT DISTINCT FROM g.year OR r.year IS NOT DISTINCT FROM g.year - 1)
GROUP BY {gk}, g.year
"""


def _levels(prefix: str) -> list[str]:
    cols = [f"{prefix}_{m:02d}" for m in range(1, 13)]
    return [_prod(cols[:t]) for t in range(1, 13)]


def ytd_index_sql(source: str, keys: list[str], value: str = "index") -> str:
    """Year-to-date index per series-year from the two-year grid."""
    pl, cl = _levels("prev"), _levels("curr")
    pts = [_ratio(pl[11], _sum(cl[: t + 1]), _sum(pl[: t + 1])) + f" AS pt{t + 1}" for t in range(12)]
    cols = ",\n  ".join(pts)
    return f"SELECT {', '.join(keys)}, year,\n  {cols}\nFROM ({two_year_grid_sql(source, keys, value)})"


def levels_sql(kind: str) -> str:
    """Monthly price levels ('level') or their running sums ('cum_level') in long form."""
    cl = _levels("curr")
    vals = cl if kind == "level" else [_sum(cl[: t + 1]) for t in range(12)]
    arms = "\nUNION ALL\n".join(
        f"SELECT country, year, {t + 1} AS month, {v} AS {kind} FROM grid" for t, v in enumerate(vals)
    )
    return f"WITH grid AS ({two_year_grid_sql('price_index_by_month', ['country'])})\n{arms}"


def annual_sql(kind: str) -> str:
    """December-on-December product ('index') or sum of a year's twelve mean links ('link_sum')."""
    links = [
        _link0(f"avg(CASE WHEN month = {m} THEN index END)") for m in range(1, 13)
    ]
    expr = _prod(links) if kind == "index" else _sum(links)
    return f"SELECT country, year, {expr} AS {kind} FROM price_index_by_month GROUP BY country, year"


QUARTER_INDEX = quarter_index_sql("price_index_by_month", ["country"])
YEAR_TO_DATE_INDEX = ytd_index_sql("price_index_by_month", ["country"])
QUARTER_GRID = quarter_grid_sql("price_index_by_month", ["country"])
TWO_YEAR_GRID = two_year_grid_sql("price_index_by_month", ["country"])
QUARTER_INDEX_BY_ITEM = quarter_index_sql("item_links", ["country", "item"])
YTD_INDEX_BY_ITEM = ytd_index_sql("item_links", ["country", "item"])
MONTHLY_PRICE_LEVELS = levels_sql("level")
CUMULATIVE_PRICE_LEVELS = levels_sql("cum_level")
DECEMBER_ON_DECEMBER_INDEX = annual_sql("index")
ANNUAL_LINK_SUM = annual_sql("link_sum")

MONTHLY_MIN_LINKS = "SELECT country, year, month, min(index) AS index FROM price_index_by_month GROUP BY ALL"
MONTHLY_MEAN_LINKS = "SELECT country, year, month, avg(index) AS index FROM price_index_by_month GROUP BY ALL"

_QUART = (
    "CASE WHEN month IS NULL THEN NULL WHEN month <= 3 THEN 1 WHEN month <= 6 THEN 2 "
    "WHEN month <= 9 THEN 3 WHEN month <= 12 THEN 4 ELSE 0 END"
)
_MONTHQUART = "CASE WHEN month IS NULL THEN NULL WHEN month BETWEEN 1 AND 12 THEN (month - 1) % 3 + 1 ELSE 0 END"
_YEARMO = "CAST(year AS VARCHAR) || CASE WHEN month < 10 THEN '0' ELSE '' END || CAST(month AS VARCHAR)"

QUARTER_ALIGNED_LINKS = f"""
SELECT country, year, {_QUART} AS quart, {_MONTHQUART} AS monthquart,
       CAST({_QUART} AS VARCHAR) || CAST({_MONTHQUART} AS VARCHAR) AS quartmo, index
FROM price_index_by_month
UNION ALL
SELECT country, year + 1, 0, {_MONTHQUART}, '0' || CAST({_MONTHQUART} AS VARCHAR), index
FROM price_index_by_month WHERE month BETWEEN 10 AND 12
"""

YEAR_ALIGNED_LINKS = """
SELECT country, year, month, index FROM price_index_by_month
UNION ALL
SELECT country, year + 1, -month, index FROM price_index_by_month
"""

QUARTER_INDEX_LONG = f"""
SELECT country, year, q.quarter, CASE q.quarter WHEN 1 THEN q1 WHEN 2 THEN q2 WHEN 3 THEN q3 ELSE q4 END AS value
FROM ({QUARTER_INDEX}) CROSS JOIN (SELECT unnest(range(1, 5)) AS quarter) q
"""

YTD_INDEX_LONG = (
    "SELECT country, year, t.month, CASE t.month "
    + " ".join(f"WHEN {m} THEN pt{m}" for m in range(1, 12))
    + " ELSE pt12 END AS value\nFROM ("
    + YEAR_TO_DATE_INDEX
    + ") CROSS JOIN (SELECT unnest(range(1, 13)) AS month) t"
)

NAMED_QUARTER_INDEX = f"""
SELECT q.year, q.country, e.code, e.region, e.currency, q.q1, q.q2, q.q3, q.q4
FROM ({QUARTER_INDEX}) q LEFT JOIN economies e ON e.country = q.country
"""

COUNTRY_YTD_INDEX = f"SELECT * FROM ({YEAR_TO_DATE_INDEX}) WHERE country = 'Norvania'"

COUNTRY_YEAR_INDICES = f"""
SELECT coalesce(p.country, q.country) AS country, coalesce(p.year, q.year) AS year,
       q.q1, q.q2, q.q3, q.q4, {', '.join(f'p.pt{t}' for t in range(1, 13))}
FROM ({YEAR_TO_DATE_INDEX}) p
FULL OUTER JOIN ({QUARTER_INDEX}) q
  ON q.country IS NOT DISTINCT FROM p.country AND q.year IS NOT DISTINCT FROM p.year
"""

QUARTER_REPORT = f"SELECT * FROM ({QUARTER_INDEX}) ORDER BY country NULLS FIRST, year NULLS FIRST LIMIT 100"
YTD_REPORT = f"SELECT * FROM ({YEAR_TO_DATE_INDEX}) ORDER BY country NULLS FIRST, year NULLS FIRST LIMIT 20"

CALENDAR_KEYS = f"""
SELECT country, item, year, month, {_YEARMO} AS yearmo, {_QUART} AS quart, {_MONTHQUART} AS monthquart,
       CAST({_QUART} AS VARCHAR) || CAST({_MONTHQUART} AS VARCHAR) AS quartmo
FROM item_links
"""

INDEX_SQL_FUNCTIONS = f"""
SELECT country, year, month, {_YEARMO} AS yearmo, {_QUART} AS quart, {_MONTHQUART} AS monthquart,
       year + 1 AS next_year
FROM price_index_by_month
"""

# Latest publication per series-month: greatest time, then largest value with
# NaN above numbers and null below.
LATEST_ITEM_LINKS = """
WITH ranked AS (
  SELECT country, item, year, month, index, published_at,
         count(*) OVER (PARTITION BY country, item, year, month) AS publications,
         row_number() OVER (PARTITION BY country, item, year, month
                            ORDER BY published_at DESC, index DESC NULLS LAST) AS rn
  FROM item_links
)
SELECT country, item, year, month, index, published_at, publications FROM ranked WHERE rn = 1
"""

_CURRENT_ITEM_LINKS = f"(SELECT country, item, year, month, index, published_at FROM ({LATEST_ITEM_LINKS}))"

QUARTER_INDEX_LATEST = quarter_index_sql(_CURRENT_ITEM_LINKS, ["country", "item"])

QUARTER_INDEX_FOR_YEAR = f"SELECT * FROM ({QUARTER_INDEX_BY_ITEM}) WHERE year = 2020"
YTD_INDEX_FOR_YEAR = f"SELECT * FROM ({YTD_INDEX_BY_ITEM}) WHERE year = 2020"

LINK_REVISIONS = """
WITH pubs AS (
  SELECT country, item, year, month, published_at, max(index) AS index
  FROM item_links GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, item, year, month ORDER BY published_at) AS up,
            row_number() OVER (PARTITION BY country, item, year, month ORDER BY published_at DESC) AS down,
            count(*) OVER (PARTITION BY country, item, year, month) AS n
  FROM pubs
)
SELECT f.country, f.item, f.year, f.month, f.published_at AS first_published_at, f.index AS first_index,
       l.published_at AS latest_published_at, l.index AS latest_index, f.n - 1 AS revisions
FROM ranked f JOIN ranked l
  ON l.country = f.country AND l.item = f.item AND l.year IS NOT DISTINCT FROM f.year AND l.month = f.month
WHERE f.up = 1 AND l.down = 1 AND f.n >= 2
"""

TOP_ITEM_INCREASES = f"""
WITH cur AS (
  SELECT * FROM ({LATEST_ITEM_LINKS})
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND index IS NOT NULL AND NOT isnan(index)
), ranked AS (
  SELECT country, year, month, item, index,
         row_number() OVER (PARTITION BY country, year, month ORDER BY index DESC, item ASC) AS rank
  FROM cur
)
SELECT country, year, month, rank, item, index FROM ranked WHERE rank <= 10
"""

ITEM_CODE_LINEAGE = """
WITH RECURSIVE edges AS (
  SELECT old_item AS a, new_item AS b FROM code_changes WHERE old_item IS NOT NULL AND new_item IS NOT NULL
  UNION
  SELECT new_item, old_item FROM code_changes WHERE old_item IS NOT NULL AND new_item IS NOT NULL
), nodes AS (
  SELECT old_item AS item FROM code_changes WHERE old_item IS NOT NULL
  UNION
  SELECT new_item FROM code_changes WHERE new_item IS NOT NULL
), reach(item, other) AS (
  SELECT item, item FROM nodes
  UNION
  SELECT r.item, e.b FROM reach r JOIN edges e ON e.a = r.other
), comp AS (
  SELECT item, min(other) AS lineage FROM reach GROUP BY item
)
SELECT item, lineage, count(*) OVER (PARTITION BY lineage) AS lineage_size FROM comp
"""

_LINEAGE_LINKS = f"""(
  SELECT l.country, coalesce(g.lineage, l.item) AS lineage, l.year, l.month, l.index
  FROM item_links l LEFT JOIN ({ITEM_CODE_LINEAGE}) g ON g.item = l.item
)"""
QUARTER_INDEX_BY_LINEAGE = quarter_index_sql(_LINEAGE_LINKS, ["country", "lineage"])

LINK_QUALITY_REPORT = """
WITH base AS (
  SELECT country,
         count(*) AS rows,
         count(*) FILTER (WHERE index IS NULL) AS null_index,
         count(*) FILTER (WHERE isnan(index)) AS nan_index,
         count(*) FILTER (WHERE month IS NULL OR month NOT BETWEEN 1 AND 12) AS bad_month,
         count(*) FILTER (WHERE year IS NULL) AS null_year
  FROM item_links GROUP BY country
), dist AS (
  SELECT country, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM item_links) GROUP BY country
), rev AS (
  SELECT country, count(*) AS revised_keys FROM (
    SELECT country, item, year, month FROM item_links GROUP BY ALL HAVING count(DISTINCT published_at) > 1
  ) GROUP BY country
)
SELECT b.country, b.rows, b.null_index, b.nan_index, b.bad_month, b.null_year,
       b.rows - d.distinct_rows AS repeated_rows, coalesce(r.revised_keys, 0) AS revised_keys
FROM base b JOIN dist d ON d.country = b.country LEFT JOIN rev r ON r.country = b.country
"""

QUARANTINE_BAD_LINKS = """
SELECT * FROM (
  SELECT country, year, month, monthName, index,
    CASE WHEN country IS NULL OR year IS NULL OR month IS NULL THEN 'missing_key'
         WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
         WHEN index IS NULL OR isnan(index) THEN 'missing_index'
         WHEN index <= 0 OR index >= 10 THEN 'not_ratio' END AS reason
  FROM price_index_by_month
) WHERE reason IS NOT NULL
"""

DUPLICATE_LINKS = """
SELECT country, year, month, count(*) AS rows, count(DISTINCT index) AS distinct_values,
       min(index) AS min_index, avg(index) AS mean_index
FROM price_index_by_month
WHERE country IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

MISSING_MONTHS = """
WITH usable AS (
  SELECT DISTINCT country, year, month FROM price_index_by_month
  WHERE country IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    AND index IS NOT NULL AND NOT isnan(index)
), span AS (
  SELECT country, CAST(unnest(generate_series(y0, y1)) AS INTEGER) AS year
  FROM (SELECT country, min(year) AS y0, max(year) AS y1 FROM usable GROUP BY country)
), gaps AS (
  SELECT s.country, s.year, m.month
  FROM span s CROSS JOIN (SELECT unnest(range(1, 13)) AS month) m
  WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.country = s.country AND u.year = s.year AND u.month = m.month)
)
SELECT country, year, list(CAST(month AS INTEGER) ORDER BY month) AS missing, CAST(count(*) AS INTEGER) AS missing_count
FROM gaps GROUP BY country, year
"""

LATE_PUBLICATIONS = """
SELECT country, year, month, count(*) AS rows, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at,
       count(*) FILTER (WHERE published_at > make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL 90 DAY) AS late_rows
FROM item_links WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
GROUP BY ALL
"""

SERIES_COVERAGE = """
SELECT country, year, count(DISTINCT item) AS series, count(*) AS rows
FROM item_links WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
"""

UNKNOWN_COUNTRIES = """
WITH used AS (
  SELECT 'price_index_by_month.country' AS source, country FROM price_index_by_month
  UNION ALL SELECT 'item_links.country', country FROM item_links
  UNION ALL SELECT 'trade_turnover.country', country FROM trade_turnover
  UNION ALL SELECT 'trade_turnover.partner', partner FROM trade_turnover
)
SELECT source, country, count(*) AS rows FROM used
WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM economies)
GROUP BY ALL
"""

LATEST_CURRENCY_RATES = """
WITH q AS (SELECT upper(currency) AS currency, rate_date, source, nominal, rate, published_at FROM currency_rates),
ranked AS (
  SELECT *, max(published_at) OVER (PARTITION BY currency, rate_date, source) AS last_pub FROM q
)
SELECT currency, rate_date, source, max(nominal) AS nominal, max(rate) AS rate,
       max(rate) / max(nominal) AS unit_rate, max(published_at) AS published_at
FROM ranked WHERE published_at = last_pub
GROUP BY currency, rate_date, source
"""

MONTHLY_AVERAGE_RATES = f"""
SELECT currency, CAST(year(rate_date) AS INTEGER) AS year, CAST(month(rate_date) AS INTEGER) AS month,
       avg(unit_rate) AS avg_unit_rate, count(*) AS quotes, count(DISTINCT rate_date) AS days
FROM ({LATEST_CURRENCY_RATES}) WHERE rate > 0 GROUP BY ALL
"""

CURRENCY_RATE_LINKS = f"""
WITH m AS ({MONTHLY_AVERAGE_RATES})
SELECT c.currency, c.year, c.month, c.avg_unit_rate / p.avg_unit_rate AS link
FROM m c JOIN m p ON p.currency = c.currency AND p.year * 12 + p.month + 1 = c.year * 12 + c.month
"""

_RATE_LINKS = f"(SELECT currency, year, month, link FROM ({CURRENCY_RATE_LINKS}))"
RATE_QUARTER_INDEX = quarter_index_sql(_RATE_LINKS, ["currency"], "link")
RATE_YTD_INDEX = ytd_index_sql(_RATE_LINKS, ["currency"], "link")

CROSS_RATES = f"""
WITH d AS (
  SELECT currency, rate_date, avg(unit_rate) AS day_rate FROM ({LATEST_CURRENCY_RATES}) WHERE rate > 0 GROUP BY ALL
)
SELECT c.currency, c.rate_date, c.day_rate / b.day_rate AS cross_rate
FROM d c JOIN d b ON b.rate_date = c.rate_date AND b.currency = 'QCU'
WHERE c.currency <> 'QCU'
"""

CURRENT_TRADE = """
SELECT * FROM (
  SELECT country, partner, commodity, lower(trim(flow)) AS flow, year, month, value, currency, published_at,
         row_number() OVER (
           PARTITION BY country, partner, commodity, lower(trim(flow)), year, month
           ORDER BY published_at DESC, value DESC NULLS LAST, currency ASC NULLS LAST) AS rn
  FROM trade_turnover WHERE lower(trim(flow)) IN ('export', 'import')
) WHERE rn = 1
"""

MONTHLY_TURNOVER = f"""
SELECT country, flow, currency, year, month, sum(value) AS total_value, count(*) AS records
FROM ({CURRENT_TRADE}) GROUP BY ALL
"""

TRADE_BALANCE = f"""
SELECT country, currency, year, month,
       coalesce(max(CASE WHEN flow = 'export' THEN total_value END), 0) AS exports,
       coalesce(max(CASE WHEN flow = 'import' THEN total_value END), 0) AS imports,
       coalesce(max(CASE WHEN flow = 'export' THEN total_value END), 0)
         - coalesce(max(CASE WHEN flow = 'import' THEN total_value END), 0) AS balance
FROM ({MONTHLY_TURNOVER}) GROUP BY ALL
"""

PARTNER_SHARES = f"""
WITH p AS (
  SELECT country, currency, year, partner, sum(value) AS turnover FROM ({CURRENT_TRADE})
  WHERE partner IS NOT NULL AND currency IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT country, currency, year, partner, turnover,
       CASE WHEN sum(turnover) OVER w = 0 THEN NULL ELSE turnover / sum(turnover) OVER w END AS share
FROM p WINDOW w AS (PARTITION BY country, currency, year)
"""

TURNOVER_CONVERTED = f"""
SELECT t.country, t.partner, t.commodity, t.flow, t.year, t.month, t.currency, t.value,
       t.value * r.avg_unit_rate AS value_home
FROM ({CURRENT_TRADE}) t
LEFT JOIN ({MONTHLY_AVERAGE_RATES}) r ON r.currency = upper(t.currency) AND r.year = t.year AND r.month = t.month
WHERE t.value IS NOT NULL AND t.currency IS NOT NULL
"""

LATEST_LINKS_PANEL = f"SELECT country, item, year, month, index, published_at FROM ({LATEST_ITEM_LINKS})"

LINK_ARRIVALS = """
SELECT country, CAST(published_at AS DATE) AS published_date, count(*) AS rows FROM item_links GROUP BY ALL
"""

STREAM_QUARANTINE_LINKS = """
SELECT * FROM (
  SELECT *,
    CASE WHEN year IS NULL OR month IS NULL THEN 'missing_key'
         WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
         WHEN index IS NULL OR isnan(index) THEN 'missing_index'
         WHEN index <= 0 OR index >= 10 THEN 'not_ratio' END AS reason
  FROM item_links
) WHERE reason IS NOT NULL
"""

PRICE_JSON_READ = "SELECT country, year, month, monthName, index FROM price_index_by_month"
PRICE_JSON_TO_TABLE = PRICE_JSON_READ
SUBMITTED_INDEX_RUN = QUARTER_INDEX

ORACLES = {
    "quarter_index": QUARTER_INDEX,
    "year_to_date_index": YEAR_TO_DATE_INDEX,
    "monthly_min_links": MONTHLY_MIN_LINKS,
    "monthly_mean_links": MONTHLY_MEAN_LINKS,
    "quarter_aligned_links": QUARTER_ALIGNED_LINKS,
    "year_aligned_links": YEAR_ALIGNED_LINKS,
    "quarter_grid": QUARTER_GRID,
    "two_year_grid": TWO_YEAR_GRID,
    "monthly_price_levels": MONTHLY_PRICE_LEVELS,
    "cumulative_price_levels": CUMULATIVE_PRICE_LEVELS,
    "december_on_december_index": DECEMBER_ON_DECEMBER_INDEX,
    "annual_link_sum": ANNUAL_LINK_SUM,
    "quarter_index_long": QUARTER_INDEX_LONG,
    "ytd_index_long": YTD_INDEX_LONG,
    "named_quarter_index": NAMED_QUARTER_INDEX,
    "country_ytd_index": COUNTRY_YTD_INDEX,
    "country_year_indices": COUNTRY_YEAR_INDICES,
    "quarter_report": QUARTER_REPORT,
    "ytd_report": YTD_REPORT,
    "calendar_keys": CALENDAR_KEYS,
    "index_sql_functions": INDEX_SQL_FUNCTIONS,
    "quarter_index_by_item": QUARTER_INDEX_BY_ITEM,
    "ytd_index_by_item": YTD_INDEX_BY_ITEM,
    "latest_item_links": LATEST_ITEM_LINKS,
    "link_revisions": LINK_REVISIONS,
    "quarter_index_latest": QUARTER_INDEX_LATEST,
    "quarter_index_for_year": QUARTER_INDEX_FOR_YEAR,
    "ytd_index_for_year": YTD_INDEX_FOR_YEAR,
    "top_item_increases": TOP_ITEM_INCREASES,
    "item_code_lineage": ITEM_CODE_LINEAGE,
    "quarter_index_by_lineage": QUARTER_INDEX_BY_LINEAGE,
    "link_quality_report": LINK_QUALITY_REPORT,
    "quarantine_bad_links": QUARANTINE_BAD_LINKS,
    "duplicate_links": DUPLICATE_LINKS,
    "missing_months": MISSING_MONTHS,
    "late_publications": LATE_PUBLICATIONS,
    "series_coverage": SERIES_COVERAGE,
    "unknown_countries": UNKNOWN_COUNTRIES,
    "latest_currency_rates": LATEST_CURRENCY_RATES,
    "monthly_average_rates": MONTHLY_AVERAGE_RATES,
    "currency_rate_links": CURRENCY_RATE_LINKS,
    "rate_quarter_index": RATE_QUARTER_INDEX,
    "rate_ytd_index": RATE_YTD_INDEX,
    "cross_rates": CROSS_RATES,
    "monthly_turnover": MONTHLY_TURNOVER,
    "trade_balance": TRADE_BALANCE,
    "partner_shares": PARTNER_SHARES,
    "turnover_converted": TURNOVER_CONVERTED,
    "price_json_read": PRICE_JSON_READ,
    "price_json_to_table": PRICE_JSON_TO_TABLE,
    "submitted_index_run": SUBMITTED_INDEX_RUN,
    "quarter_index_incremental": QUARTER_INDEX_BY_ITEM,
    "ytd_index_incremental": YTD_INDEX_BY_ITEM,
    "item_panel_upsert": LATEST_LINKS_PANEL,
    "quarter_index_stream": QUARTER_INDEX_BY_ITEM,
    "ytd_index_stream": YTD_INDEX_BY_ITEM,
    "latest_links_stream": LATEST_LINKS_PANEL,
    "link_arrivals_stream": LINK_ARRIVALS,
    "stream_quarantine_links": STREAM_QUARANTINE_LINKS,
}


def all_sql() -> dict[str, str]:
    """Every reference statement, by the name of the query it states."""
    return dict(ORACLES)
