"""SQL fragments shared by the reference statements (DuckDB dialect)."""

from dealscope.functions.labels import INSTALMENT_CODE, WON_CODES

# Trailing whitespace of any kind (the same character set as the Spark code).
TRIM_SQL = (r"regexp_replace({c}, '[\t\n\x0B\f\r\x1C-\x1F \x{{85}}\x{{A0}}\x{{1680}}"
            r"\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+$', '')")


def trim(c: str) -> str:
    return TRIM_SQL.format(c=c)


WON_LIST = ", ".join(f"'{c}'" for c in WON_CODES)


def won(c: str = "outcome") -> str:
    return f"(CASE WHEN {trim(c)} IN ({WON_LIST}) THEN 1 ELSE 0 END)"


def quarter(c: str) -> str:
    return f"CAST(quarter({c}) AS INTEGER)"


# Rows as cleaned for training and the funnel: resolved, deduplicated (smallest
# row_id per deal, forecast date, area and review), instalments dropped, outcome
# trimmed, won added.
CLEAN_SQL = f"""
cleaned AS (
  SELECT * REPLACE ({trim('outcome')} AS outcome), {won('outcome')} AS won
  FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id, forecast_ts, area, cadence_id
                                 ORDER BY row_id) AS rn
    FROM deal_reviews WHERE outcome_ts IS NOT NULL) d
  WHERE rn = 1 AND outcome IS DISTINCT FROM '{INSTALMENT_CODE}'
)"""


def area_won_sql(src: str) -> str:
    """CTEs ``{src}_closed`` and ``{src}_aw`` adding area_won to relation ``src``."""
    return f"""
{src}_last AS (SELECT deal_id, max(cadence_id) AS c FROM {src} WHERE won = 1 GROUP BY deal_id),
{src}_closed AS (
  SELECT DISTINCT s.deal_id, s.area FROM {src} s
  JOIN {src}_last l ON s.deal_id = l.deal_id AND s.cadence_id = l.c WHERE s.won = 1),
{src}_aw AS (
  SELECT s.*, CASE WHEN s.won = 1 AND EXISTS (
      SELECT 1 FROM {src}_closed c WHERE c.deal_id = s.deal_id
      AND c.area IS NOT DISTINCT FROM s.area) THEN 1 ELSE 0 END AS area_won
  FROM {src} s)"""
