"""Reference SQL (DuckDB dialect) for the analysis jobs, used by the tests as an independent check.

Each constant states in plain SQL what one job returns, over the input tables
registered as views under their own names.  The SQL follows the definitions
directly -- a whole-series window for the index and profile, one explicit
trend formula per segment, the power-law fit written out with regression
aggregates -- and rounds doubles to 6 places as the jobs do.  Grids are
written out as literal tables.
"""

from __future__ import annotations

from hurstlab.params import DEFAULT_PARAMS, SHORT_SCALES, SMALL_SCALES, WIDE_Q, AnalysisParams

BAD = "({v} IS NULL OR isnan({v}) OR isinf({v}))"


def _bad(v: str) -> str:
    return BAD.format(v=v)


def _k(keys, alias=None) -> str:
    return ", ".join(f"{alias}.{k}" if alias else k for k in keys)


def _on(keys, a, b) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


def _r(expr: str) -> str:
    return f"(round({expr}, 6) + 0.0)"


def _grid_sql(params: AnalysisParams) -> tuple[str, str]:
    scales = ", ".join(f"({i}, {s})" for i, s in enumerate(params.scales))
    qs = ", ".join(f"({i}, {q!r}::DOUBLE)" for i, q in enumerate(params.qs))
    return (
        f"SELECT * FROM (VALUES {scales}) t(scale_idx, scale)",
        f"SELECT * FROM (VALUES {qs}) t(q_idx, q)",
    )


def _fit_aggs(x: str, y: str, base: float) -> str:
    ok = f"({x} > 0 AND {y} > 0 AND NOT {_bad(x)} AND NOT {_bad(y)})"
    u = f"CASE WHEN {ok} THEN ln({x}) / ln({base!r}) END"
    w = f"CASE WHEN {ok} THEN ln({y}) / ln({base!r}) END"
    return f"""count(*) AS _n,
        count(*) FILTER (WHERE NOT coalesce({ok}, FALSE)) AS _nbad,
        avg({u}) AS _mu, avg({w}) AS _mw,
        regr_sxx({w}, {u}) AS _cuu, regr_sxy({w}, {u}) AS _cuw, regr_syy({w}, {u}) AS _cww,
        sum(({u}) * ({u})) AS _ruu, sum(({u}) * ({w})) AS _ruw, sum(({w}) * ({w})) AS _rww"""


def _fit_est(intercept: bool) -> dict[str, str]:
    suu, suw, sww = ("_cuu", "_cuw", "_cww") if intercept else ("_ruu", "_ruw", "_rww")
    defined = f"(_nbad = 0 AND _n >= 2 AND {suu} <> 0)"
    slope = f"CASE WHEN {defined} THEN {suw} / {suu} END"
    sse = f"CASE WHEN {defined} THEN greatest({sww} - {suw} * {suw} / {suu}, 0.0) END"
    dof = "(_n - 2)" if intercept else "(_n - 1)"
    return {
        "slope": slope,
        "intercept": f"CASE WHEN {defined} THEN {'_mw - (' + slope + ') * _mu' if intercept else '0.0'} END",
        "r2": f"CASE WHEN {defined} AND {sww} <> 0 THEN 1.0 - ({sse}) / {sww} END",
        "mse": f"CASE WHEN {defined} AND _n >= 3 THEN ({sse}) / {dof} END",
    }


def analysis_ctes(readings: str, keys: list[str], order: str, params: AnalysisParams) -> str:
    """CTEs ``rd .. spec`` of the whole analysis over ``readings`` (keys, ordering columns, v)."""
    K = _k(keys)
    sc, qg = _grid_sql(params)
    l1, l2 = params.l1, params.l2
    ls = "TRUE" if params.reg_param == 0 else "FALSE"
    nscales, base = len(params.scales), float(params.log_base)
    est = _fit_est(params.intercept)
    step = params.q_step
    return f"""
rd AS ({readings}),
st AS (
    SELECT {K}, count(*)::BIGINT AS n,
        count(*) FILTER (WHERE {_bad('v')})::BIGINT AS n_bad,
        (sum((CASE WHEN NOT {_bad('v')} THEN v END)::DECIMAL(38, 18)))::DOUBLE AS _dsum
    FROM rd GROUP BY {K}),
stats AS (SELECT {K}, n, n_bad, CASE WHEN n_bad = 0 THEN _dsum / n END AS mean FROM st),
ix AS (SELECT {K}, v, row_number() OVER (PARTITION BY {K} ORDER BY {order}) - 1 AS idx FROM rd),
pr AS (
    SELECT {_k(keys, 'ix')}, ix.idx, ix.v - s.mean AS centered,
        sum(ix.v - s.mean) OVER (PARTITION BY {_k(keys, 'ix')} ORDER BY ix.idx
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS profile,
        s.n
    FROM ix JOIN stats s ON {_on(keys, 'ix', 's')} WHERE s.n_bad = 0),
sc AS ({sc}),
qg AS ({qg}),
sg AS (
    SELECT {_k(keys, 'pr')}, sc.scale_idx, sc.scale, pr.idx // sc.scale AS segment,
        pr.idx % sc.scale AS pos, pr.idx, pr.profile
    FROM pr, sc WHERE pr.idx // sc.scale < pr.n // sc.scale),
mo AS (
    SELECT {K}, scale_idx, scale, segment, count(*) AS _cnt, avg(profile) AS _mean,
        var_pop(profile) AS _var, covar_pop(profile, pos) AS _cov
    FROM sg GROUP BY {K}, scale_idx, scale, segment),
c1 AS (SELECT *, sqrt((scale * scale - 1.0) / 12.0) AS sx, sqrt(_var) AS sy FROM mo),
c2 AS (SELECT *, _cov / sx AS c FROM c1),
c3 AS (
    SELECT *, CASE WHEN sy = 0 THEN 0.0
        ELSE sign(c) * greatest(abs(c) - {l1!r}, 0.0) * sy / (sy + {l2!r}) END AS g
    FROM c2),
trend AS (
    SELECT {K}, scale_idx, scale, segment, g / sx AS slope,
        _mean - (g / sx) * (scale - 1.0) / 2.0 AS level,
        _mean - (g / sx) * (scale - 1.0) / 2.0 - (g / sx) * (segment * scale)::DOUBLE AS intercept
    FROM c3),
rms AS (
    SELECT {K}, scale_idx, scale, segment,
        CASE WHEN {ls} AND _var - c * c <= 1e-13 * _var THEN 0.0
            ELSE sqrt(greatest(_var - c * c, 0.0) + (c - g) * (c - g)) END AS rms
    FROM c3),
f2 AS (
    SELECT {K}, scale_idx, scale, count(*)::BIGINT AS n_segments, sqrt(avg(rms * rms)) AS f2
    FROM rms GROUP BY {K}, scale_idx, scale),
f0 AS (
    SELECT {K}, scale_idx, scale, exp(avg(CASE WHEN rms = 0 THEN 0.0 ELSE ln(rms) END)) AS f0
    FROM rms GROUP BY {K}, scale_idx, scale),
fqm AS (
    SELECT {_k(keys, 'rms')}, rms.scale_idx, rms.scale, qg.q_idx, qg.q,
        avg(CASE WHEN qg.q = 0 THEN (CASE WHEN rms.rms = 0 THEN 0.0 ELSE ln(rms.rms) END)
            ELSE (CASE WHEN rms.rms = 0 THEN 0.0 ELSE pow(rms.rms, qg.q) END) END) AS _m
    FROM rms, qg GROUP BY {_k(keys, 'rms')}, rms.scale_idx, rms.scale, qg.q_idx, qg.q),
fq AS (
    SELECT {K}, scale_idx, scale, q_idx, q,
        CASE WHEN q = 0 THEN exp(_m) ELSE pow(_m, 1.0 / q) END AS fq
    FROM fqm),
base AS (
    SELECT {K}, n, n_bad, (SELECT count(*) FROM sc WHERE sc.scale <= stats.n)::INTEGER AS n_scales
    FROM stats),
hfit AS (SELECT {K}, {_fit_aggs('scale::DOUBLE', 'f2', base)} FROM f2 GROUP BY {K}),
hurst AS (
    SELECT {_k(keys, 'b')}, b.n, b.n_scales,
        CASE WHEN b.n_bad = 0 AND b.n_scales = {nscales} AND h._n = {nscales} THEN {est['slope']} END AS hurst,
        CASE WHEN b.n_bad = 0 AND b.n_scales = {nscales} AND h._n = {nscales} THEN {est['mse']} END AS mse,
        CASE WHEN b.n_bad = 0 AND b.n_scales = {nscales} AND h._n = {nscales} THEN {est['r2']} END AS r2
    FROM base b LEFT JOIN hfit h ON {_on(keys, 'b', 'h')}),
gfit AS (SELECT {K}, q_idx, {_fit_aggs('scale::DOUBLE', 'fq', base)} FROM fq GROUP BY {K}, q_idx),
gh AS (
    SELECT {_k(keys, 'b')}, qg.q_idx, qg.q,
        CASE WHEN b.n_bad = 0 AND b.n_scales = {nscales} AND g._n = {nscales} THEN {est['slope']} END AS h
    FROM base b CROSS JOIN qg
    LEFT JOIN gfit g ON {_on(keys, 'b', 'g')} AND g.q_idx = qg.q_idx),
tau AS (SELECT *, q * h - 1.0 AS tau FROM gh),
strength AS (
    SELECT * FROM (
        SELECT *, (lead(tau) OVER w - tau) / {step!r} AS alpha, lead(q_idx) OVER w AS _nx
        FROM tau WINDOW w AS (PARTITION BY {K} ORDER BY q_idx))
    WHERE _nx IS NOT NULL),
spec AS (SELECT {K}, q_idx, q, alpha, q * alpha - tau AS f_alpha FROM strength),
width AS (
    SELECT {K}, CASE WHEN count(alpha) = count(*) THEN max(alpha) - min(alpha) END AS width
    FROM spec GROUP BY {K}),
results AS (
    SELECT {_k(keys, 'h')}, h.n, h.n_scales, h.hurst, h.mse, h.r2, w.width
    FROM hurst h LEFT JOIN width w ON {_on(keys, 'h', 'w')}),
summary AS (
    SELECT {_k(keys, 'h')}, h.n, h.n_scales, w.width,
        CASE WHEN w.width IS NOT NULL THEN
            (SELECT list({{'q': {_r('s.q')}, 'alpha': {_r('s.alpha')}, 'f_alpha': {_r('s.f_alpha')}}} ORDER BY s.q_idx)
             FROM spec s WHERE {_on(keys, 's', 'h')}) END AS spectrum
    FROM hurst h LEFT JOIN width w ON {_on(keys, 'h', 'w')})
"""


def _sql(readings: str, keys: list[str], order: str, params: AnalysisParams, select: str) -> str:
    return "WITH " + analysis_ctes(readings, keys, order, params).strip() + "\n" + select.strip() + "\n"


SAMPLE_READINGS = """
SELECT series_id, seq, value AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id) AS _c FROM samples) WHERE _c = 1
"""
SK = ["series_id"]


def _samples(select: str, params: AnalysisParams = DEFAULT_PARAMS) -> str:
    return _sql(SAMPLE_READINGS, SK, "seq", params, select)


def _rounded(cols: str) -> str:
    return ", ".join(_r(c.strip()) + " AS " + c.strip() for c in cols.split(","))


SERIES_STATS_SQL = _samples(f"SELECT series_id, n, n_bad, {_rounded('mean')} FROM stats")
INDEX_SERIES_SQL = """
WITH rd AS (SELECT series_id, seq, value FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id) AS _c FROM samples) WHERE _c = 1)
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY seq) - 1)::BIGINT AS idx, seq, value FROM rd
"""
CENTER_SERIES_SQL = _samples(f"SELECT series_id, idx::BIGINT AS idx, {_rounded('centered')} FROM pr")
BUILD_PROFILE_SQL = _samples(f"SELECT series_id, idx::BIGINT AS idx, {_rounded('profile')} FROM pr")
SEGMENT_BOUNDS_SQL = _samples(
    """SELECT s.series_id, sc.scale_idx::INTEGER AS scale_idx, sc.scale::INTEGER AS scale, j.segment::BIGINT AS segment,
        (j.segment * sc.scale)::BIGINT AS start_idx, (j.segment * sc.scale + sc.scale - 1)::BIGINT AS end_idx
    FROM stats s, sc, LATERAL (SELECT unnest(range(s.n // sc.scale)) AS segment) j
    WHERE sc.scale <= s.n"""
)
ASSIGN_SEGMENTS_SQL = _samples(
    f"SELECT series_id, scale_idx, scale, segment::BIGINT AS segment, pos::BIGINT AS pos, idx::BIGINT AS idx, {_rounded('profile')} FROM sg"
)
SEGMENT_TREND_SQL = _samples(
    f"SELECT series_id, scale_idx, scale, segment::BIGINT AS segment, {_rounded('slope, level, intercept')} FROM trend"
)
SEGMENT_RMS_SQL = _samples(f"SELECT series_id, scale_idx, scale, segment::BIGINT AS segment, {_rounded('rms')} FROM rms")
FLUCTUATION_F2_SQL = _samples(f"SELECT series_id, scale_idx, scale, n_segments, {_rounded('f2')} FROM f2")
FLUCTUATION_F0_SQL = _samples(f"SELECT series_id, scale_idx, scale, {_rounded('f0')} FROM f0")
FLUCTUATION_FQ_SQL = _samples(f"SELECT series_id, scale_idx, scale, q_idx, {_rounded('q, fq')} FROM fq")
FLUCTUATION_TABLE_SQL = _samples(
    f"""SELECT f2.series_id, f2.scale_idx, f2.scale, f2.n_segments, {_r('f2.f2')} AS f2,
        (SELECT list({_r('fq.fq')} ORDER BY fq.q_idx) FROM fq
         WHERE fq.series_id = f2.series_id AND fq.scale_idx = f2.scale_idx) AS fq
    FROM f2"""
)
HURST_EXPONENT_SQL = _samples(f"SELECT series_id, n, n_scales, {_rounded('hurst, mse, r2')} FROM hurst")
GENERALIZED_HURST_SQL = _samples(f"SELECT series_id, q_idx, {_rounded('q, h')} FROM gh")
MASS_EXPONENT_SQL = _samples(f"SELECT series_id, q_idx, {_rounded('q, h, tau')} FROM tau")
SINGULARITY_STRENGTH_SQL = _samples(f"SELECT series_id, q_idx, {_rounded('q, h, tau, alpha')} FROM strength")
SINGULARITY_SPECTRUM_SQL = _samples(f"SELECT series_id, q_idx, {_rounded('q, alpha, f_alpha')} FROM spec")
SPECTRAL_WIDTH_SQL = _samples(f"SELECT series_id, {_rounded('width')} FROM width")
SPECTRUM_SUMMARY_SQL = _samples(f"SELECT series_id, n, n_scales, {_rounded('width')}, spectrum FROM summary")
ANALYZE_SERIES_SQL = _samples(f"SELECT series_id, n, n_scales, {_rounded('hurst, mse, r2, width')} FROM results")
LEAST_SQUARES_ANALYSIS_SQL = _samples(
    f"SELECT series_id, n, n_scales, {_rounded('hurst, mse, r2, width')} FROM results",
    DEFAULT_PARAMS.with_(reg_param=0.0),
)
WIDE_Q_SPECTRUM_SQL = _samples(
    f"SELECT series_id, n, n_scales, {_rounded('width')}, spectrum FROM summary", DEFAULT_PARAMS.with_(**WIDE_Q)
)
HURST_BY_DAY_SQL = _sql(
    """SELECT series_id, (ts AT TIME ZONE 'UTC')::DATE AS day, seq, value AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY sample_id) AS _c FROM samples) WHERE _c = 1""",
    ["series_id", "day"],
    "seq",
    AnalysisParams(**SHORT_SCALES),
    f"SELECT series_id, day, n, n_scales, {_rounded('hurst, mse, r2')} FROM hurst",
)

EVENT_READINGS = "SELECT 0 AS one, event_id, value AS v{extra} FROM events"
EVENT_ORDER = "event_id, v ASC NULLS LAST"
EVENTS_ANALYSIS_SQL = _sql(
    EVENT_READINGS.format(extra=""), ["one"], EVENT_ORDER, DEFAULT_PARAMS,
    f"SELECT n, n_scales, {_rounded('hurst, mse, r2, width')} FROM results",
)
EVENTS_SHORT_SCALE_ANALYSIS_SQL = _sql(
    EVENT_READINGS.format(extra=""), ["one"], EVENT_ORDER, AnalysisParams(**SHORT_SCALES),
    f"SELECT n, n_scales, {_rounded('hurst, mse, r2, width')} FROM results",
)
EVENTS_SPECTRUM_SQL = _sql(
    EVENT_READINGS.format(extra=""), ["one"], EVENT_ORDER, DEFAULT_PARAMS,
    f"""SELECT t.q_idx, {_r('t.q')} AS q, {_r('t.h')} AS h, {_r('t.tau')} AS tau,
        {_r('s.alpha')} AS alpha, {_r('p.f_alpha')} AS f_alpha
    FROM tau t LEFT JOIN strength s ON s.q_idx = t.q_idx LEFT JOIN spec p ON p.q_idx = t.q_idx""",
)
EVENTS_TYPE_HURST_SQL = _sql(
    "SELECT event_type, event_id, value AS v FROM events", ["event_type"], EVENT_ORDER,
    AnalysisParams(**SHORT_SCALES),
    f"SELECT event_type, n, n_scales, {_rounded('hurst, mse, r2, width')} FROM results",
)
EVENTS_USER_HURST_SQL = _sql(
    "SELECT user_id, event_id, value AS v FROM events", ["user_id"], EVENT_ORDER,
    AnalysisParams(**SMALL_SCALES),
    f"SELECT user_id, n, n_scales, {_rounded('hurst, mse, r2, width')} FROM results",
)
ORDER_PRICE_HURST_SQL = _sql(
    "SELECT 0 AS one, o_orderkey, o_totalprice AS v FROM orders", ["one"], "o_orderkey", DEFAULT_PARAMS,
    f"SELECT n, n_scales, {_rounded('hurst, mse, r2, width')} FROM results",
)

DEDUP_SAMPLES_SQL = """
SELECT sample_id, series_id, seq, ts, value, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id) AS _c FROM samples) WHERE _c = 1
"""

_POWER_LAW_EST = _fit_est(True)
_POWER_LAW_EST0 = _fit_est(False)
POWER_LAW_FIT_SQL = f"""
WITH a AS (SELECT fit_id, {_fit_aggs('x', 'y', 2.0)} FROM loglog_points GROUP BY fit_id)
SELECT fit_id, _n::BIGINT AS n_points,
    {_r(_POWER_LAW_EST['slope'])} AS slope, {_r(_POWER_LAW_EST['intercept'])} AS intercept,
    {_r(_POWER_LAW_EST['r2'])} AS r2, {_r(_POWER_LAW_EST['mse'])} AS mse,
    {_r(_POWER_LAW_EST0['slope'])} AS slope_0, {_r(_POWER_LAW_EST0['r2'])} AS r2_0, {_r(_POWER_LAW_EST0['mse'])} AS mse_0
FROM a
"""
FLUCTUATION_HURST_SQL = f"""
WITH d AS (SELECT DISTINCT curve_id, scale_idx, scale, f2 FROM fluctuation_points),
a AS (SELECT curve_id, {_fit_aggs('scale', 'f2', 2.0)} FROM d GROUP BY curve_id)
SELECT curve_id, _n::INTEGER AS n_scales, {_r(_POWER_LAW_EST['slope'])} AS hurst,
    {_r(_POWER_LAW_EST['mse'])} AS mse, {_r(_POWER_LAW_EST['r2'])} AS r2
FROM a
"""

TRIM = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"
UPLOAD_VALIDATION_SQL = f"""
WITH l AS (SELECT file_name, line_no, NOT regexp_full_match({TRIM}, '{NUMBER}') AS bad FROM upload_lines)
SELECT file_name, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE bad)::BIGINT AS n_bad,
    min(line_no) FILTER (WHERE bad) AS first_bad_line, count(*) FILTER (WHERE bad) = 0 AS accepted
FROM l GROUP BY file_name
"""
_ACCEPTED_LINES = f"""
SELECT file_name, line_no - 1 AS idx, TRY_CAST({TRIM} AS DOUBLE) AS v FROM upload_lines
WHERE file_name IN (SELECT file_name FROM upload_lines GROUP BY file_name
                    HAVING bool_and(regexp_full_match({TRIM}, '{NUMBER}')))
"""
READ_SERIES_SQL = f"SELECT file_name, idx::BIGINT AS idx, v AS value FROM ({_ACCEPTED_LINES})"
UPLOAD_HURST_SQL = _sql(
    _ACCEPTED_LINES, ["file_name"], "idx", DEFAULT_PARAMS,
    f"SELECT file_name, n, n_scales, {_rounded('hurst, mse, r2')} FROM hurst",
)
UPLOAD_SPECTRUM_SQL = _sql(
    _ACCEPTED_LINES, ["file_name"], "idx", DEFAULT_PARAMS,
    f"SELECT file_name, n, n_scales, {_rounded('width')}, spectrum FROM summary",
)

_VALID_PROFILES = """
SELECT profile_id, idx, min(yval) AS yval FROM profile_points
WHERE profile_id IN (
    SELECT profile_id FROM (
        SELECT profile_id, idx, count(DISTINCT yval) AS k FROM profile_points GROUP BY profile_id, idx)
    GROUP BY profile_id HAVING min(idx) = 0 AND max(idx) = count(*) - 1 AND max(k) = 1)
GROUP BY profile_id, idx
"""
FROM_PROFILE_SQL = f"SELECT profile_id, idx, yval AS profile FROM ({_VALID_PROFILES})"
_PROFILE_CTES = analysis_ctes(
    f"SELECT profile_id, idx, yval AS v FROM ({_VALID_PROFILES})", ["profile_id"], "idx", DEFAULT_PARAMS
)
# Delivered profiles are used as the profile directly: replace the centring and summing step.
_PROFILE_CTES = _PROFILE_CTES.replace(
    "pr AS (",
    "pr AS (SELECT p.profile_id, p.idx, 0.0 AS centered, p.v AS profile, s.n FROM rd p "
    "JOIN stats s ON p.profile_id = s.profile_id),\n_unused_pr AS (",
    1,
)
PROFILE_FLUCTUATION_TABLE_SQL = "WITH " + _PROFILE_CTES.strip() + f"""
SELECT f2.profile_id, f2.scale_idx, f2.scale, f2.n_segments, {_r('f2.f2')} AS f2,
    (SELECT list({_r('fq.fq')} ORDER BY fq.q_idx) FROM fq
     WHERE fq.profile_id = f2.profile_id AND fq.scale_idx = f2.scale_idx) AS fq
FROM f2
"""
PROFILE_HURST_SQL = "WITH " + _PROFILE_CTES.strip() + f"""
SELECT profile_id, n, n_scales, {_rounded('hurst, mse, r2, width')} FROM results
"""

SAMPLE_QUALITY_REPORT_SQL = """
WITH r AS (
    SELECT series_id, sample_id, count(*) AS rows_, any_value(value) AS value, any_value(ts) AS ts,
        any_value(ingested_at > ts + INTERVAL 1 HOUR) AS late
    FROM samples GROUP BY series_id, sample_id),
s AS (
    SELECT series_id, sum(rows_)::BIGINT AS n_rows, count(*)::BIGINT AS n_readings,
        count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null,
        count(*) FILTER (WHERE value IS NOT NULL AND (isnan(value) OR isinf(value)))::BIGINT AS n_nonfinite,
        count(*) FILTER (WHERE late)::BIGINT AS n_late, min(ts) AS first_ts, max(ts) AS last_ts
    FROM r GROUP BY series_id)
SELECT series_id, n_rows, n_readings, n_rows - n_readings AS n_copies, n_null, n_nonfinite, n_late,
    series_id IN (SELECT series_id FROM series_catalog) AS in_catalog, first_ts, last_ts,
    n_null = 0 AND n_nonfinite = 0 AND n_readings >= 1024 AS analysable
FROM s
"""

REQUEST_VALIDATION_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS _c FROM analysis_requests) WHERE _c = 1),
e AS (
    SELECT request_id, series_id,
        coalesce(q_min, -5.0)::DOUBLE AS q_min, coalesce(q_max, 5.0)::DOUBLE AS q_max,
        coalesce(q_count, 101)::INTEGER AS q_count, coalesce(scale_min, 16)::INTEGER AS scale_min,
        coalesce(scale_max, 1024)::INTEGER AS scale_max, coalesce(scale_count, 19)::INTEGER AS scale_count,
        coalesce(reg_param, 0.3)::DOUBLE AS reg_param, coalesce(l1_ratio, 0.8)::DOUBLE AS l1_ratio,
        coalesce(log_base, 2.0)::DOUBLE AS log_base, coalesce(intercept, TRUE) AS intercept
    FROM r),
v AS (
    SELECT *, series_id IN (SELECT series_id FROM samples) AS known_series,
        CASE WHEN NOT q_count >= 2 THEN 'q_count'
             WHEN NOT scale_count >= 2 THEN 'scale_count'
             WHEN NOT q_min < q_max THEN 'q_range'
             WHEN NOT (scale_min >= 2 AND scale_min < scale_max) THEN 'scale_range'
             WHEN NOT (reg_param >= 0 AND l1_ratio >= 0 AND l1_ratio <= 1) THEN 'penalty'
             WHEN NOT (log_base > 0 AND log_base <> 1) THEN 'log_base' END AS reason
    FROM e)
SELECT *, reason IS NULL AS valid FROM v
"""

SOURCE_SCALING_SUMMARY_SQL = _samples(
    f"""SELECT lower(trim(c.site)) AS site, count(*)::BIGINT AS n_series, count(r.hurst)::BIGINT AS n_estimated,
        {_r('avg(r.hurst)')} AS mean_hurst, {_r('min(r.hurst)')} AS min_hurst, {_r('max(r.hurst)')} AS max_hurst,
        {_r('avg(r.width)')} AS mean_width
    FROM results r LEFT JOIN series_catalog c ON c.series_id = r.series_id
    GROUP BY lower(trim(c.site))"""
)
TOP_PERSISTENT_SERIES_SQL = _samples(
    f"""SELECT site, rank::INTEGER AS rank, series_id, {_r('hurst')} AS hurst, {_r('r2')} AS r2, name FROM (
        SELECT lower(trim(c.site)) AS site, r.series_id, r.hurst, r.r2, trim(c.name) AS name,
            row_number() OVER (PARTITION BY lower(trim(c.site)) ORDER BY r.hurst DESC, r.series_id) AS rank
        FROM results r LEFT JOIN series_catalog c ON c.series_id = r.series_id
        WHERE r.hurst IS NOT NULL)
    WHERE rank <= 10"""
)
