"""Plain SQL statements of what several jobs compute, for checking them.

Each constant is a self-contained query over the input tables registered
under their own names (adoption_panel, panel_corrections, ...).  They are
written for DuckDB and serve as an independent statement of the result:
the tests run both and compare.
"""

from __future__ import annotations

from panelforge import schema as S

_MEASURE_SELECT = ",\n        ".join(
    f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in S.MEASURES
)

# The current panel: NaN and blank party as null, latest delivered copy per id.
CURRENT_PANEL = f"""
current_panel AS (
    SELECT * EXCLUDE (_copy) FROM (
        SELECT index_id, zone, state_code, year, delivered_at,
        {_MEASURE_SELECT},
        NULLIF(party, '') AS party,
        row_number() OVER (PARTITION BY index_id ORDER BY delivered_at DESC) AS _copy
        FROM adoption_panel
    ) WHERE _copy = 1
)"""

MODEL_ROWS = (
    "model_rows AS (SELECT * FROM current_panel WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in [S.TARGET, *S.FEATURES])
    + ")"
)


def with_current(body: str, model: bool = False) -> str:
    ctes = CURRENT_PANEL + (",\n" + MODEL_ROWS if model else "")
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


STATE_YEAR_MEAN = with_current("""
SELECT state_code, year, avg(ev_share_pct) AS mean_ev_share,
       count(*)::BIGINT AS n_rows, count(ev_share_pct)::BIGINT AS n_values
FROM current_panel GROUP BY state_code, year
""")

_RAW_COLUMNS = [f.name for f in S.RAW_PANEL_SCHEMA.fields]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in S.MEASURES else f"({c} IS NULL)"


NULL_PROFILE = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)})::BIGINT AS n_missing, "
        f"count(*)::BIGINT AS n_rows FROM adoption_panel"
        for c in _RAW_COLUMNS
    ]
    + [
        "SELECT 'total' AS column_name, ("
        + " + ".join(f"count(*) FILTER (WHERE {_missing(c)})" for c in _RAW_COLUMNS)
        + ")::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM adoption_panel"
    ]
)

COMPLETE_CASE_COUNT = (
    "SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE NOT ("
    + " OR ".join(_missing(c) for c in _RAW_COLUMNS)
    + "))::BIGINT AS n_complete, count(*)::BIGINT - count(*) FILTER (WHERE NOT ("
    + " OR ".join(_missing(c) for c in _RAW_COLUMNS)
    + "))::BIGINT AS n_incomplete FROM adoption_panel"
)

PARTY_VALUE_COUNTS = with_current("""
SELECT party, n, n / sum(n) OVER () AS share,
       row_number() OVER (ORDER BY n DESC, party::BLOB ASC NULLS LAST)::INTEGER AS rank
FROM (SELECT party, count(*)::BIGINT AS n FROM current_panel GROUP BY party)
""")

ZONE_PARTY_MODE = with_current("""
WITH counted AS (
    SELECT zone, party, count(*) AS n, min(year) AS y0,
           arg_min(index_id, (year, index_id)) AS id0
    FROM current_panel WHERE party IS NOT NULL GROUP BY zone, party
), best AS (
    SELECT zone, arg_min(party, (-n, y0, id0)) AS party_mode, max(n)::BIGINT AS n_mode
    FROM counted GROUP BY zone
)
SELECT z.zone, b.party_mode, coalesce(b.n_mode, 0)::BIGINT AS n_mode
FROM (SELECT DISTINCT zone FROM current_panel) z LEFT JOIN best b USING (zone)
""")

SUMMARY_STATS = with_current("\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count({m})::BIGINT AS n, avg({m}) AS mean, stddev_samp({m}) AS sd, "
    f"quantile_cont({m}, 0.5) AS median, min({m}) AS min, max({m}) AS max FROM current_panel"
    for m in S.MEASURES
))

TREND_PROFILE = with_current("\nUNION ALL\n".join(
    f"SELECT year, '{m}' AS measure, count(*)::BIGINT AS n_rows, count({m})::BIGINT AS n, "
    f"min({m}) AS min, avg({m}) AS mean, max({m}) AS max FROM current_panel GROUP BY year"
    for m in [S.TARGET, *S.FEATURES]
))

CONSTANT_FEATURES = with_current("\nUNION ALL\n".join(
    f"SELECT year, '{m}' AS measure, count({m})::BIGINT AS n, "
    f"CASE WHEN count({m}) > 0 THEN min({m}) = max({m}) END AS constant FROM current_panel GROUP BY year"
    for m in S.MEASURES
))

BOXPLOT_STATS = with_current("\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, n, q1, median, q3, q3 - q1 AS iqr,
       (SELECT min({m}) FROM current_panel WHERE {m} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max({m}) FROM current_panel WHERE {m} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM current_panel WHERE {m} < q1 - 1.5 * (q3 - q1) OR {m} > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM (SELECT count({m})::BIGINT AS n, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median,
             quantile_cont({m}, 0.75) AS q3 FROM current_panel)"""
    for m in [S.TARGET, *S.FEATURES]
))

OUTLIER_ROWS = with_current("""
WITH f AS (
    SELECT quantile_cont(ev_share_pct, 0.25) AS q1, quantile_cont(ev_share_pct, 0.75) AS q3 FROM current_panel
)
SELECT index_id, zone, year, ev_share_pct,
       CASE WHEN ev_share_pct < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM current_panel, f
WHERE ev_share_pct < q1 - 1.5 * (q3 - q1) OR ev_share_pct > q3 + 1.5 * (q3 - q1)
""")

HISTOGRAM = with_current("""
WITH v AS (SELECT ev_share_pct AS x FROM current_panel WHERE ev_share_pct IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w FROM v),
b AS (
    SELECT CASE WHEN w > 0 THEN least(floor((x - lo) / w)::INTEGER + 1, 30) ELSE 1 END AS bin, count(*) AS n
    FROM v, r GROUP BY 1
)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(b.n, 0)::BIGINT AS n
FROM range(1, 31) g(bin) CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
""")

_CORR_VARS = [S.TARGET, *S.FEATURES]
CORRELATION_MATRIX = with_current("\nUNION ALL\n".join(
    f"""SELECT '{a}' AS var_a, '{b}' AS var_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r
FROM current_panel"""
    for a in _CORR_VARS for b in _CORR_VARS
))

NORMALITY_TRANSFORMS = with_current("""
WITH v AS (
    SELECT 'raw' AS form, ev_share_pct AS x FROM current_panel WHERE ev_share_pct IS NOT NULL
    UNION ALL SELECT 'log', ln(ev_share_pct) FROM current_panel WHERE ev_share_pct > 0
    UNION ALL SELECT 'sqrt', sqrt(ev_share_pct) FROM current_panel WHERE ev_share_pct >= 0
), m AS (SELECT form, avg(x) AS mu FROM v GROUP BY form)
SELECT form, count(*)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS sd,
       avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) AS skewness,
       avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 AS kurtosis
FROM v JOIN m USING (form) GROUP BY form
""")

ENCODE_PARTY = with_current("""
SELECT index_id, party,
       CASE WHEN party = 'Republican' THEN 0 WHEN party = 'Democratic' THEN 1 END::INTEGER AS party_code,
       CASE WHEN party = 'Republican' THEN 'Republican' WHEN party = 'Democratic' THEN 'Democratic' END AS party_label
FROM current_panel
""")

ONE_HOT_PARTY = with_current("""
WITH levels AS (SELECT DISTINCT party AS level FROM current_panel WHERE party IS NOT NULL),
kept AS (SELECT level FROM levels WHERE level::BLOB > (SELECT min(level::BLOB) FROM levels))
SELECT index_id, level, coalesce((party = level)::INTEGER, 0) AS indicator FROM current_panel, kept
""")

IMPUTE_MEAN = with_current("""
SELECT index_id, zone, year, coalesce(incentives, (SELECT avg(incentives) FROM current_panel)) AS incentives
FROM current_panel
""")

IMPUTE_PERIOD_MEAN = with_current("""
WITH donors AS (
    SELECT zone, avg(metro_committees) AS m FROM current_panel
    WHERE year IN (2018, 2020) AND metro_committees IS NOT NULL GROUP BY zone
)
SELECT index_id, zone, year,
       CASE WHEN metro_committees IS NULL AND year = 2019 THEN round_even(d.m, 0) ELSE metro_committees END AS metro_committees
FROM current_panel LEFT JOIN donors d USING (zone)
""")

IMPUTE_TREND = with_current("""
WITH fit AS (
    SELECT zone, regr_slope(gasoline_price_per_gallon, year) AS b, regr_intercept(gasoline_price_per_gallon, year) AS a,
           count(DISTINCT year) FILTER (WHERE gasoline_price_per_gallon IS NOT NULL) AS k
    FROM current_panel GROUP BY zone
)
SELECT index_id, zone, year,
       coalesce(gasoline_price_per_gallon, CASE WHEN k >= 2 THEN a + b * year END) AS gasoline_price_per_gallon
FROM current_panel LEFT JOIN fit USING (zone)
""")

IMPUTE_TREND_FIT_PERIODS = with_current("""
WITH fit AS (
    SELECT regr_slope(fuel_economy, year) AS b, regr_intercept(fuel_economy, year) AS a,
           count(DISTINCT year) AS k
    FROM current_panel WHERE year BETWEEN 2018 AND 2020 AND fuel_economy IS NOT NULL
)
SELECT index_id, zone, year, coalesce(fuel_economy, CASE WHEN k >= 2 THEN a + b * year END) AS fuel_economy
FROM current_panel, fit
""")

IMPUTE_TREND_OR_MEDIAN = with_current("""
WITH fit AS (
    SELECT zone, regr_slope(trucks, year) AS b, regr_intercept(trucks, year) AS a,
           count(DISTINCT year) FILTER (WHERE trucks IS NOT NULL) AS k, quantile_cont(trucks, 0.5) AS med
    FROM current_panel GROUP BY zone
)
SELECT index_id, zone, year,
       coalesce(trucks, CASE WHEN k >= 2 THEN a + b * year WHEN k = 1 THEN med END) AS trucks
FROM current_panel LEFT JOIN fit USING (zone)
""")

IMPUTE_GROUP_MODE = with_current("""
WITH counted AS (
    SELECT zone, party, count(*) AS n, min(year) AS y0, arg_min(index_id, (year, index_id)) AS id0
    FROM current_panel WHERE party IS NOT NULL GROUP BY zone, party
), best AS (SELECT zone, arg_min(party, (-n, y0, id0)) AS m FROM counted GROUP BY zone)
SELECT index_id, zone, year, coalesce(party, m) AS party FROM current_panel LEFT JOIN best USING (zone)
""")

_FOLD_YEARS = "SELECT year, count(*)::BIGINT AS n FROM model_rows GROUP BY year"

EXPANDING_FOLDS = with_current(f"""
WITH y AS ({_FOLD_YEARS}),
t AS (SELECT year AS test_year FROM y WHERE year BETWEEN 2017 AND 2022 AND EXISTS (SELECT 1 FROM y y2 WHERE y2.year < y.year))
SELECT t.test_year::INTEGER AS test_year, y.year::INTEGER AS year,
       CASE WHEN y.year = t.test_year THEN 'test' ELSE 'train' END AS role, y.n AS n_rows
FROM t JOIN y ON y.year <= t.test_year
""", model=True)

SLIDING_FOLDS = with_current(f"""
WITH y AS (SELECT year, n, row_number() OVER (ORDER BY year) AS i FROM ({_FOLD_YEARS})),
t AS (SELECT year AS test_year, i FROM y WHERE i > 3)
SELECT t.test_year::INTEGER AS test_year, y.year::INTEGER AS year,
       CASE WHEN y.year = t.test_year THEN 'test' ELSE 'train' END AS role, y.n AS n_rows
FROM t JOIN y ON y.i BETWEEN t.i - 3 AND t.i
""", model=True)

BASELINE_ERROR = with_current("""
WITH tr AS (SELECT year + 1 AS test_year, avg(ev_share_pct) AS m, avg(ln(1 + ev_share_pct)) AS ml FROM model_rows GROUP BY year)
SELECT r.year::INTEGER AS test_year, sqrt(avg(power(r.ev_share_pct - tr.m, 2))) AS baseline_rmse,
       sqrt(avg(power(r.ev_share_pct - (exp(tr.ml) - 1), 2))) AS baseline_rmse_log
FROM model_rows r JOIN tr ON tr.test_year = r.year GROUP BY r.year
""", model=True)

YOY_CHANGE_TABLE = with_current(
    "WITH l AS (SELECT zone, year, "
    + ", ".join(
        f"({c} - lag({c}) OVER w) / (lag({c}) OVER w + 1e-9) AS {c}_yoy_pct_change"
        for c in [S.TARGET, *S.FEATURES]
    )
    + ", row_number() OVER w AS _i FROM current_panel WINDOW w AS (PARTITION BY zone ORDER BY year, index_id))\n"
    + "SELECT zone || '_' || year AS observation_id, year, zone, "
    + ", ".join(f"{c}_yoy_pct_change" for c in [S.TARGET, *S.FEATURES])
    + " FROM l WHERE _i > 1 AND "
    + " AND ".join(f"{c}_yoy_pct_change IS NOT NULL" for c in [S.TARGET, *S.FEATURES])
)

STANDARDIZE_FEATURES = with_current(
    "WITH f AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in S.FEATURES)
    + " FROM current_panel WHERE year <= 2021)\nSELECT index_id, year, "
    + ", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS z_{c}" for c in S.FEATURES)
    + " FROM current_panel, f"
)

def _nzv_sql() -> str:
    ctes = ",\n".join(
        f"counts_{i} AS (SELECT {m} AS v, count(*) AS c FROM current_panel WHERE {m} IS NOT NULL GROUP BY {m})"
        for i, m in enumerate(S.MEASURES)
    )
    bodies = "\nUNION ALL\n".join(
        f"""SELECT '{m}' AS measure,
       CASE WHEN (SELECT count(*) FROM counts_{i}) > 1
            THEN (SELECT max(c) FROM counts_{i})::DOUBLE / (SELECT c FROM counts_{i} ORDER BY c DESC LIMIT 1 OFFSET 1) END AS freq_ratio,
       100.0 * (SELECT count(*) FROM counts_{i}) / (SELECT sum(c) FROM counts_{i}) AS pct_unique"""
        for i, m in enumerate(S.MEASURES)
    )
    return (
        f"WITH {CURRENT_PANEL},\n{ctes},\nbase AS ({bodies})\n"
        "SELECT measure, freq_ratio, pct_unique, (freq_ratio IS NULL) AS zero_var, "
        "(freq_ratio IS NULL) OR (coalesce(freq_ratio > 19, false) AND pct_unique <= 10) AS nzv FROM base"
    )


NEAR_ZERO_VARIANCE = _nzv_sql()

_PANEL_SELECT = ", ".join(c for c in S.PANEL_COLUMNS)

INGEST_PANEL = with_current(f"SELECT {_PANEL_SELECT} FROM current_panel")

_MEASURE_LIST = ", ".join(f"'{m}'" for m in S.MEASURES)

APPLY_CORRECTIONS = with_current(
    f"""
SELECT p.index_id, p.zone, p.state_code, p.year, p.delivered_at,
       {", ".join(f"CASE WHEN w.has_{m} = 1 THEN w.v_{m} ELSE p.{m} END AS {m}" for m in S.MEASURES)},
       p.party
FROM current_panel p
LEFT JOIN (
    SELECT c.index_id,
           {", ".join(f"max(CASE WHEN c.mk = '{m}' AND c.received_at > q.delivered_at THEN 1 END) AS has_{m}, "
                      f"max(CASE WHEN c.mk = '{m}' AND c.received_at > q.delivered_at THEN c.value END) AS v_{m}"
                      for m in S.MEASURES)}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY index_id, mk ORDER BY received_at DESC, correction_id DESC) AS rk
        FROM (SELECT DISTINCT *, lower(trim(measure)) AS mk FROM panel_corrections)
        WHERE mk IN ({_MEASURE_LIST})
    ) c
    JOIN current_panel q ON q.index_id = c.index_id
    WHERE c.rk = 1
    GROUP BY c.index_id
) w ON w.index_id = p.index_id
"""
)

# Columns of the current panel that the profiling jobs describe, with their type names.
_PROFILED = [(c, "bigint" if c == S.ROW_ID else "int" if c == S.PERIOD else "double" if c in S.MEASURES else "string")
             for c in S.PANEL_COLUMNS if c != S.STAMP]

COLUMN_KINDS = with_current("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    + ("'categorical'" if t == "string" else f"CASE WHEN count(DISTINCT {c}) < 5 THEN 'discrete' ELSE 'continuous' END")
    + f" AS kind, count(DISTINCT {c})::BIGINT AS n_distinct, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_missing "
    f"FROM current_panel"
    for c, t in _PROFILED
))

PROFILE_REPORT = with_current("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_missing, "
    f"count(DISTINCT {c})::BIGINT AS n_distinct, "
    + (
        "NULL::BIGINT AS n_zero, NULL::BIGINT AS n_negative, NULL::DOUBLE AS mean, NULL::DOUBLE AS sd, NULL::DOUBLE AS min, "
        "NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max"
        if t == "string"
        else f"count(*) FILTER (WHERE {c} = 0)::BIGINT AS n_zero, count(*) FILTER (WHERE {c} < 0)::BIGINT AS n_negative, "
        f"avg({c}) AS mean, stddev_samp({c}) AS sd, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q1, "
        f"quantile_cont({c}, 0.5)::DOUBLE AS median, quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max"
    )
    + " FROM current_panel"
    for c, t in _PROFILED
))

_NB = S.NEIGHBOR_FEATURES
_NB_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _NB)

# One standardised point per zone in 2023 (the larger index_id), scaled over all complete 2023 rows.
NEIGHBOR_POINTS = f"""
nb_rows AS (SELECT * FROM current_panel WHERE year = 2023 AND {_NB_COMPLETE}),
nb_stats AS (SELECT {", ".join(f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(_NB))} FROM nb_rows),
nb_points AS (
    SELECT zone, state_code, {", ".join(f"({c} - m{i}) / s{i} AS z{i}" for i, c in enumerate(_NB))}
    FROM (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY index_id DESC) AS rk FROM nb_rows), nb_stats
    WHERE rk = 1
)"""

_DIST = "sqrt(" + " + ".join(f"(a.z{i} - b.z{i}) * (a.z{i} - b.z{i})" for i in range(len(_NB))) + ")"

KNN_NEIGHBORS = f"""WITH {CURRENT_PANEL.strip()},{NEIGHBOR_POINTS},
targets AS (SELECT zone FROM current_panel GROUP BY zone HAVING count(trucks) = 0)
SELECT target_zone, rank, neighbor_zone, distance FROM (
    SELECT a.zone AS target_zone, b.zone AS neighbor_zone, {_DIST} AS distance,
           row_number() OVER (PARTITION BY a.zone ORDER BY {_DIST}, b.zone)::INTEGER AS rank
    FROM nb_points a JOIN targets t ON a.zone = t.zone JOIN nb_points b ON a.zone <> b.zone
) WHERE rank <= 5"""

PAIRWISE_DISTANCE = f"""WITH {CURRENT_PANEL.strip()},{NEIGHBOR_POINTS}
SELECT a.state_code, a.zone AS zone_a, b.zone AS zone_b, {_DIST} AS distance
FROM nb_points a JOIN nb_points b ON a.state_code = b.state_code AND a.zone < b.zone"""

EXTREME_PAIRS = f"""WITH {CURRENT_PANEL.strip()},{NEIGHBOR_POINTS},
pairs AS (
    SELECT a.state_code, a.zone AS zone_a, b.zone AS zone_b, {_DIST} AS distance
    FROM nb_points a JOIN nb_points b ON a.state_code = b.state_code AND a.zone < b.zone
), ends AS (SELECT state_code, min(distance) AS lo, max(distance) AS hi FROM pairs GROUP BY state_code)
SELECT p.state_code, 'closest' AS kind, zone_a, zone_b, distance FROM pairs p JOIN ends e USING (state_code) WHERE distance = lo
UNION ALL
SELECT p.state_code, 'furthest' AS kind, zone_a, zone_b, distance FROM pairs p JOIN ends e USING (state_code) WHERE distance = hi"""

IMPUTE_NEIGHBOR_MEAN = f"""WITH {CURRENT_PANEL.strip()},{NEIGHBOR_POINTS},
targets AS (SELECT zone FROM current_panel GROUP BY zone HAVING count(trucks) = 0),
nb AS (
    SELECT target_zone, neighbor_zone FROM (
        SELECT a.zone AS target_zone, b.zone AS neighbor_zone,
               row_number() OVER (PARTITION BY a.zone ORDER BY {_DIST}, b.zone) AS rank
        FROM nb_points a JOIN targets t ON a.zone = t.zone JOIN nb_points b ON a.zone <> b.zone
    ) WHERE rank <= 5
), fill AS (
    SELECT nb.target_zone AS zone, p.year, avg(p.trucks) AS v
    FROM nb JOIN current_panel p ON p.zone = nb.neighbor_zone WHERE p.trucks IS NOT NULL
    GROUP BY nb.target_zone, p.year
)
SELECT c.index_id, c.zone, c.year, coalesce(c.trucks, f.v) AS trucks
FROM current_panel c LEFT JOIN fill f ON f.zone = c.zone AND f.year = c.year"""

SHARE_DENSITY = with_current("""
WITH vals AS (
    SELECT 'raw' AS form, ev_share_pct AS v FROM current_panel WHERE ev_share_pct IS NOT NULL
    UNION ALL
    SELECT 'log1p' AS form, ln(1 + ev_share_pct) AS v FROM current_panel WHERE ev_share_pct IS NOT NULL
), s AS (
    SELECT form, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM vals GROUP BY form
), grid AS (
    SELECT form, h, (g + 1)::INTEGER AS point, lo + (hi - lo) * g / 199.0 AS x FROM s, range(200) t(g)
)
SELECT grid.form, point, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / sqrt(2 * pi())) / h AS density
FROM grid JOIN vals USING (form) GROUP BY grid.form, point, x, h
""")

IMPUTE_NEIGHBOR_MODE = f"""WITH {CURRENT_PANEL.strip()},{NEIGHBOR_POINTS},
targets AS (SELECT zone FROM current_panel GROUP BY zone HAVING count(party) = 0),
nb AS (
    SELECT target_zone, neighbor_zone, rank FROM (
        SELECT a.zone AS target_zone, b.zone AS neighbor_zone,
               row_number() OVER (PARTITION BY a.zone ORDER BY {_DIST}, b.zone) AS rank
        FROM nb_points a JOIN targets t ON a.zone = t.zone JOIN nb_points b ON a.zone <> b.zone
    ) WHERE rank <= 5
), counted AS (
    SELECT nb.target_zone AS zone, p.year, p.party, count(*) AS n, min(nb.rank) AS nearest
    FROM nb JOIN current_panel p ON p.zone = nb.neighbor_zone WHERE p.party IS NOT NULL
    GROUP BY nb.target_zone, p.year, p.party
), fill AS (
    SELECT zone, year, arg_min(party, (-n, nearest)) AS v FROM counted GROUP BY zone, year
)
SELECT c.index_id, c.zone, c.year, coalesce(c.party, f.v) AS party
FROM current_panel c LEFT JOIN fill f ON f.zone = c.zone AND f.year = c.year"""
