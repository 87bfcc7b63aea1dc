"""Reference SQL of the jobs, for checking them against an independent engine.

Each constant states in plain SQL (DuckDB dialect, tables registered as views
under their names) what one job returns.  The tests run the job on Spark and
the SQL on DuckDB over the same Parquet tables and compare the rows.  Shared
steps (cleaning, split, settings, grading) are written once as CTE text.
"""

from __future__ import annotations

from tidewatch.schema import ACTIONS, FEATURES, LEVELS, WHOLE_FEATURES


def _finite(name: str) -> str:
    if name in WHOLE_FEATURES:
        return f"{name} IS NOT NULL"
    return f"({name} IS NOT NULL AND isfinite({name}))"


FINITE_PREDICATE = " AND ".join(_finite(f) for f in FEATURES)
CLEAN_LABEL = "coalesce(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), 'nan')"

CLEAN_CTE = f"""clean AS (
  SELECT * REPLACE ({CLEAN_LABEL} AS label) FROM flow_records WHERE {FINITE_PREDICATE}
)"""

SPLIT_CTE = CLEAN_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no, record_id) AS rank,
         count(*) OVER (PARTITION BY source_file) AS n
  FROM clean
),
split AS (
  SELECT *, CASE WHEN rank <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM ranked
),
counts AS (
  SELECT label, count(*) FILTER (WHERE split = 'train') AS train_count,
         count(*) FILTER (WHERE split = 'test') AS test_count
  FROM split GROUP BY label
),
rare AS (
  SELECT *, (label <> 'BENIGN' AND train_count < 500) OR (train_count = 0 AND test_count > 0) AS is_rare FROM counts
),
quota AS (
  SELECT label, least(300 - train_count, CAST(floor(test_count * 0.8) AS BIGINT)) AS to_move FROM rare
  WHERE is_rare AND 300 - train_count > 0 AND test_count > 0
),
moved AS (
  SELECT record_id FROM (
    SELECT s.record_id, q.to_move,
           row_number() OVER (PARTITION BY s.label ORDER BY s.source_file, s.line_no, s.record_id) AS pos
    FROM split s JOIN quota q USING (label) WHERE s.split = 'test'
  ) WHERE pos <= to_move
),
boosted AS (
  SELECT s.* REPLACE (CASE WHEN m.record_id IS NOT NULL THEN 'train' ELSE s.split END AS split),
         m.record_id IS NOT NULL AS moved
  FROM split s LEFT JOIN moved m USING (record_id)
)"""

CONFIG_CTE = """kv AS (
  SELECT config_version, line_no, trim(split_part(l, '=', 1)) AS key, trim(substr(l, strpos(l, '=') + 1)) AS value
  FROM (SELECT config_version, line_no, trim(line) AS l FROM detector_settings)
  WHERE l <> '' AND NOT starts_with(l, '#') AND strpos(l, '=') > 0
),
latest_kv AS (
  SELECT config_version, key, arg_max(value, line_no) AS value FROM kv
  WHERE key IN ('OPTIMAL_OPERATIONAL_PERCENTILE', 'SECURITY_THRESHOLD', 'BENIGN_INDEX')
  GROUP BY config_version, key
),
versions AS (SELECT config_version, min(written_at) AS written_at FROM detector_settings GROUP BY config_version),
cfg AS (
  SELECT v.config_version, v.written_at,
         lead(v.written_at) OVER (ORDER BY v.written_at, v.config_version) AS valid_to,
         TRY_CAST(TRY_CAST(max(value) FILTER (WHERE key = 'OPTIMAL_OPERATIONAL_PERCENTILE') AS DOUBLE) AS INTEGER) AS percentile,
         round(TRY_CAST(max(value) FILTER (WHERE key = 'SECURITY_THRESHOLD') AS DOUBLE), 6) AS threshold,
         TRY_CAST(TRY_CAST(max(value) FILTER (WHERE key = 'BENIGN_INDEX') AS DOUBLE) AS INTEGER) AS benign_index
  FROM versions v LEFT JOIN latest_kv k USING (config_version)
  GROUP BY v.config_version, v.written_at
)"""

_ACTION = (
    "CASE action_code WHEN 0 THEN 'ALLOW' WHEN 1 THEN 'THROTTLE' WHEN 2 THEN 'DROP' WHEN 3 THEN 'HONEYPOT' "
    "ELSE 'DROP' END"
)
_LEVEL = """CASE WHEN predicted_class = 'BENIGN' AND NOT anomalous THEN 'GREEN'
            WHEN predicted_class = 'BENIGN' AND anomalous THEN 'ORANGE'
            WHEN predicted_class IN ('DDoS', 'DoS GoldenEye', 'DoS Hulk', 'Heartbleed') THEN 'RED'
            WHEN action IN ('DROP', 'HONEYPOT') THEN 'ORANGE' ELSE 'YELLOW' END"""

GRADED_CTE = CONFIG_CTE + f""",
log AS (SELECT * FROM detection_log QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY logged_at) = 1),
ent AS (SELECT detection_id, unnest(map_keys(class_probs)) AS k, unnest(map_values(class_probs)) AS v FROM log),
best AS (
  SELECT detection_id, first(k ORDER BY v DESC, k ASC) AS predicted_class, max(v) AS confidence
  FROM ent WHERE v IS NOT NULL GROUP BY detection_id
),
g1 AS (
  SELECT log.*, best.predicted_class, best.confidence,
         coalesce(log.anomaly_score < cfg.threshold, false) AS anomalous, {_ACTION} AS action
  FROM log LEFT JOIN best USING (detection_id) LEFT JOIN cfg USING (config_version)
),
graded AS (
  SELECT *, coalesce(predicted_class <> 'BENIGN', true) OR alert_level IN ('ORANGE', 'RED') AS is_threat
  FROM (SELECT *, {_LEVEL} AS alert_level FROM g1)
)"""

OUTCOMES_CTE = GRADED_CTE + f""",
outcomes AS (
  SELECT g.*, coalesce(regexp_replace(f.label, '^\\s+|\\s+$', '', 'g'), 'nan') AS true_class
  FROM graded g JOIN flow_records f ON g.record_id = f.record_id
),
outcomes2 AS (SELECT *, true_class <> 'BENIGN' AS is_attack FROM outcomes)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


def _values(name: str, items: list[str]) -> str:
    rows = ", ".join(f"('{v}')" for v in items)
    return f"(VALUES {rows}) AS t({name})"


def _pct(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) * 100.0 / nullif(CAST({den} AS DOUBLE), 0), 0.0)"


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0.0)"


CLASS_DISTRIBUTION_SQL = _with(
    CLEAN_CTE, "SELECT label, count(*) AS count FROM clean GROUP BY label ORDER BY count DESC, label"
)

CLEAN_LABELS_SQL = f"SELECT record_id, {CLEAN_LABEL} AS label FROM flow_records"

SOURCE_RANK_SQL = _with(SPLIT_CTE, "SELECT record_id, source_file, line_no, rank, n FROM ranked")

CHRONOLOGICAL_SPLIT_SQL = _with(SPLIT_CTE, "SELECT record_id, source_file, line_no, label, split FROM split")

RARE_CLASSES_SQL = _with(SPLIT_CTE, "SELECT label, train_count, test_count, is_rare FROM rare")

TEST_ONLY_CLASSES_SQL = _with(SPLIT_CTE, "SELECT label, test_count FROM counts WHERE train_count = 0 AND test_count > 0")

DIAGNOSE_SPLIT_SQL = _with(
    SPLIT_CTE,
    f"""SELECT label, train_count, test_count, {_pct('test_count', 'train_count + test_count')} AS test_pct,
           train_count = 0 AS missing_from_train, train_count > 0 AND train_count < 100 AS low_train FROM counts""",
)

BOOST_RARE_CLASSES_SQL = _with(SPLIT_CTE, "SELECT record_id, label, split, moved FROM boosted")

LABEL_INDEX_SQL = _with(
    CLEAN_CTE,
    """SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx, label = 'BENIGN' AS is_benign
       FROM (SELECT DISTINCT label FROM clean)""",
)

CLASS_WEIGHTS_SQL = _with(
    SPLIT_CTE,
    """SELECT label, count, least(20.0, CAST(sum(count) OVER () AS DOUBLE) / (count(*) OVER () * count)) AS weight
       FROM (SELECT label, count(*) AS count FROM boosted WHERE split = 'train' GROUP BY label)""",
)

SAMPLE_TEST_EXACT_SQL = _with(SPLIT_CTE, "SELECT record_id, label FROM boosted WHERE split = 'test'")

PROTECTED_SAMPLE_SQL = _with(
    SPLIT_CTE,
    """SELECT b.record_id, b.label, coalesce(r.is_rare, false) AS is_rare
       FROM boosted b LEFT JOIN rare r USING (label) WHERE b.split = 'train'""",
)

FIT_SCALER_SQL = _with(
    SPLIT_CTE,
    "SELECT feature, pos, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {i} AS pos, avg(CAST({f} AS DOUBLE)) AS mean, stddev_pop(CAST({f} AS DOUBLE)) AS std "
        f"FROM boosted WHERE split = 'train'"
        for i, f in enumerate(FEATURES)
    )
    + ")",
)

ASSERT_REAL_SCALER_SQL = _with(
    SPLIT_CTE,
    "SELECT CAST(count(*) AS INTEGER) AS n_features, bool_and(abs(mean) <= 1e-8 AND abs(scale - 1.0) <= 1e-8 + 1e-5) "
    "AS is_identity FROM (SELECT mean, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM ("
    + " UNION ALL ".join(
        f"SELECT avg(CAST({f} AS DOUBLE)) AS mean, stddev_pop(CAST({f} AS DOUBLE)) AS std FROM boosted WHERE split = 'train'"
        for f in FEATURES
    )
    + "))",
)

DROP_NONFINITE_FLOWS_SQL = (
    "SELECT record_id, source_file, line_no, flow_key, host_id, timezone('UTC', ts) AS ts, label, "
    "map([" + ", ".join(f"'{f}'" for f in FEATURES) + "], [" + ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES)
    + f"]) AS features FROM flow_records WHERE {FINITE_PREDICATE}"
)


def _imputed(f: str) -> str:
    if f in WHOLE_FEATURES:
        return f"coalesce(CAST({f} AS DOUBLE), 0.0)"
    return f"CASE WHEN {f} IS NULL OR NOT isfinite({f}) THEN 0.0 ELSE {f} END"


def _bad(f: str) -> str:
    if f in WHOLE_FEATURES:
        return f"CAST({f} IS NULL AS INTEGER)"
    return f"CAST({f} IS NULL OR NOT isfinite({f}) AS INTEGER)"


_IMPUTED_MAP = (
    "map([" + ", ".join(f"'{f}'" for f in FEATURES) + "], [" + ", ".join(_imputed(f) for f in FEATURES) + "])"
)

IMPUTE_NONFINITE_FLOWS_SQL = (
    "SELECT record_id, source_file, line_no, host_id, timezone('UTC', ts) AS ts, label, CAST("
    + " + ".join(_bad(f) for f in FEATURES)
    + f" AS INTEGER) AS n_imputed, {_IMPUTED_MAP} AS features FROM flow_records"
)

FLOW_TO_PAYLOAD_SQL = f"SELECT record_id, {_IMPUTED_MAP} AS features, false AS include_shap FROM flow_records"

UNSCORED_FLOWS_SQL = f"""SELECT record_id, source_file, line_no, timezone('UTC', ts) AS ts, {CLEAN_LABEL} AS label
FROM flow_records f WHERE NOT EXISTS (SELECT 1 FROM detection_log d WHERE d.record_id = f.record_id)"""

REPLAY_SLICE_SQL = """SELECT record_id, source_file, r FROM (
  SELECT record_id, source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_no, record_id) AS r
  FROM flow_records) WHERE r >= 15000 AND r < 20000"""

REPLAY_FEED_SQL = f"""SELECT record_id, source_file, line_no, is_attack, {_IMPUTED_MAP} AS features FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, is_attack ORDER BY line_no, record_id) AS q FROM (
    SELECT *, NOT coalesce(label = 'BENIGN', false) AS is_attack FROM (
      SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no, record_id) AS r FROM flow_records)
    WHERE r >= 15000 AND r < 20000))
WHERE q <= CASE WHEN is_attack THEN 70 ELSE 30 END"""

CHECK_FLOW_SOURCE_SQL = f"""WITH base AS (
  SELECT *, max(ts) OVER (PARTITION BY source_file ORDER BY line_no, record_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM flow_records
),
rep AS (
  SELECT source_file, sum(c - 1) AS repeated_rows FROM (
    SELECT source_file, count(*) AS c FROM flow_records
    GROUP BY source_file, host_id, regexp_replace(label, '^\\s+|\\s+$', '', 'g'), {", ".join(FEATURES)}) GROUP BY source_file
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE NOT ({FINITE_PREDICATE})) AS nonfinite_rows,
       count(*) FILTER (WHERE label IS NULL OR regexp_replace(label, '^\\s+|\\s+$', '', 'g') = '') AS null_labels,
       count(*) FILTER (WHERE label IS NOT NULL AND regexp_replace(label, '^\\s+|\\s+$', '', 'g') <> label) AS padded_labels,
       timezone('UTC', min(ts)) AS min_ts, timezone('UTC', max(ts)) AS max_ts,
       count(*) FILTER (WHERE ts < prior_max) AS late_rows,
       CAST(any_value(rep.repeated_rows) AS BIGINT) AS repeated_rows
FROM base LEFT JOIN rep USING (source_file) GROUP BY source_file"""

LOAD_DETECTOR_CONFIG_SQL = _with(
    CONFIG_CTE,
    "SELECT config_version, timezone('UTC', written_at) AS written_at, timezone('UTC', valid_to) AS valid_to, "
    "percentile, threshold, benign_index FROM cfg",
)

DEDUPE_DETECTIONS_SQL = _with(
    GRADED_CTE,
    "SELECT detection_id, timezone('UTC', logged_at) AS logged_at, record_id, request_id, host_id, config_version, "
    "anomaly_score, action_code, processing_ms FROM log",
)

GRADE_DETECTIONS_SQL = _with(
    GRADED_CTE,
    "SELECT detection_id, timezone('UTC', logged_at) AS logged_at, host_id, predicted_class, confidence, "
    "anomaly_score, anomalous, action, alert_level, is_threat, processing_ms FROM graded",
)

DETECTION_OUTCOMES_SQL = _with(
    OUTCOMES_CTE,
    "SELECT detection_id, record_id, true_class, predicted_class, confidence, anomalous, action, alert_level, "
    "is_attack FROM outcomes2",
)

PREDICTED_CLASS_SQL = _with(
    GRADED_CTE,
    """SELECT detection_id, predicted_class,
              CAST(list_position(list_sort(map_keys(class_probs)), predicted_class) - 1 AS INTEGER) AS class_idx,
              confidence FROM graded""",
)

CHOOSE_ACTION_SQL = _with(
    GRADED_CTE,
    """SELECT detection_id, q,
       CASE WHEN 5 - 20 * q >= greatest(5 - 20 * q, -0.5 + 5.5 * q, -2 + 10 * q, -1 + 7 * q) - 1e-12 THEN 'ALLOW'
            WHEN -0.5 + 5.5 * q >= greatest(-0.5 + 5.5 * q, -2 + 10 * q, -1 + 7 * q) - 1e-12 THEN 'THROTTLE'
            WHEN -2 + 10 * q >= greatest(-2 + 10 * q, -1 + 7 * q) - 1e-12 THEN 'DROP' ELSE 'HONEYPOT' END AS best_action,
       greatest(5 - 20 * q, -0.5 + 5.5 * q, -2 + 10 * q, -1 + 7 * q) AS expected_reward
       FROM (SELECT detection_id, least(1.0, greatest(0.0, coalesce(1.0 - class_probs['BENIGN'], 1.0))) AS q FROM log)""",
)

ROLLING_THREAT_RATE_SQL = _with(
    GRADED_CTE,
    """SELECT detection_id, host_id, timezone('UTC', logged_at) AS logged_at,
              avg(CASE WHEN predicted_class = 'BENIGN' THEN 0.0 ELSE 1.0 END) OVER (
                PARTITION BY host_id ORDER BY logged_at, detection_id ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS rate
       FROM graded""",
)

ROLLING_THREAT_RATE_GLOBAL_SQL = _with(
    GRADED_CTE,
    """SELECT detection_id, timezone('UTC', logged_at) AS logged_at,
              avg(CASE WHEN predicted_class = 'BENIGN' THEN 0.0 ELSE 1.0 END) OVER (
                ORDER BY logged_at, detection_id ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS rate
       FROM graded""",
)

HOST_THREAT_SUMMARY_SQL = _with(
    GRADED_CTE,
    """SELECT host_id, count(*) AS detections, count(*) FILTER (WHERE is_threat) AS threats,
              count(*) FILTER (WHERE alert_level = 'RED') AS red, count(*) FILTER (WHERE alert_level = 'ORANGE') AS orange,
              max(rate) AS peak_rate, timezone('UTC', min(logged_at)) AS first_seen, timezone('UTC', max(logged_at)) AS last_seen
       FROM (SELECT *, avg(CASE WHEN predicted_class = 'BENIGN' THEN 0.0 ELSE 1.0 END) OVER (
               PARTITION BY host_id ORDER BY logged_at, detection_id ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS rate
             FROM graded)
       GROUP BY host_id ORDER BY detections DESC, host_id""",
)

STALE_CONFIG_DETECTIONS_SQL = _with(
    GRADED_CTE + """,
expected AS (
  SELECT l.detection_id, l.logged_at, l.config_version,
         (SELECT c.config_version FROM cfg c WHERE c.written_at <= l.logged_at
          ORDER BY c.written_at DESC, c.config_version DESC LIMIT 1) AS expected_version
  FROM log l
)""",
    """SELECT e.detection_id, timezone('UTC', e.logged_at) AS logged_at, e.config_version, e.expected_version,
              u.threshold AS used_threshold, x.threshold AS expected_threshold
       FROM expected e LEFT JOIN cfg u ON u.config_version = e.config_version
       LEFT JOIN cfg x ON x.config_version = e.expected_version
       WHERE e.expected_version IS NULL OR e.config_version IS DISTINCT FROM e.expected_version""",
)

_REWARD = """CASE action WHEN 'ALLOW' THEN CASE WHEN is_attack THEN -15.0 ELSE 5.0 END
                     WHEN 'THROTTLE' THEN CASE WHEN is_attack THEN 5.0 ELSE -0.5 END
                     WHEN 'DROP' THEN CASE WHEN is_attack THEN 8.0 ELSE -2.0 END
                     ELSE CASE WHEN is_attack THEN 6.0 ELSE -1.0 END END"""

ACTION_REWARD_SQL = _with(OUTCOMES_CTE, f"SELECT detection_id, action, is_attack, {_REWARD} AS reward FROM outcomes2")

POLICY_VALUE_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT true_class, rows, total_reward, total_reward / rows AS mean_reward FROM (
          SELECT true_class, count(*) AS rows, sum({_REWARD}) AS total_reward FROM outcomes2 GROUP BY true_class
          UNION ALL
          SELECT '__all__', count(*), sum({_REWARD}) FROM outcomes2 HAVING count(*) > 0)""",
)

CLASSIFICATION_REPORT_SQL = _with(
    OUTCOMES_CTE,
    f""", classes AS (SELECT true_class AS class FROM outcomes2 UNION SELECT predicted_class FROM outcomes2
                      WHERE predicted_class IS NOT NULL),
       per AS (
         SELECT c.class,
                (SELECT count(*) FROM outcomes2 o WHERE o.true_class = c.class AND o.predicted_class = c.class) AS tp,
                (SELECT count(*) FROM outcomes2 o WHERE o.predicted_class = c.class) AS predicted,
                (SELECT count(*) FROM outcomes2 o WHERE o.true_class = c.class) AS support
         FROM classes c),
       m AS (SELECT class, {_ratio('tp', 'predicted')} AS precision, {_ratio('tp', 'support')} AS recall, support, tp FROM per),
       f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
       SELECT class, precision, recall, f1, support FROM f
       UNION ALL SELECT 'accuracy', {_ratio('sum(tp)', 'sum(support)')}, {_ratio('sum(tp)', 'sum(support)')},
                        {_ratio('sum(tp)', 'sum(support)')}, sum(support) FROM f
       UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
       UNION ALL SELECT 'weighted avg', {_ratio('sum(precision * support)', 'sum(support)')},
                        {_ratio('sum(recall * support)', 'sum(support)')}, {_ratio('sum(f1 * support)', 'sum(support)')},
                        sum(support) FROM f""",
)

CONFUSION_MATRIX_SQL = _with(
    OUTCOMES_CTE,
    """, classes AS (SELECT true_class AS class FROM outcomes2 UNION SELECT predicted_class FROM outcomes2
                      WHERE predicted_class IS NOT NULL)
       SELECT t.class AS true_class, p.class AS predicted_class,
              (SELECT count(*) FROM outcomes2 o WHERE o.true_class = t.class AND o.predicted_class = p.class) AS count
       FROM classes t, classes p""",
)

TIER1_SANITY_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT count(*) AS rows, {_ratio('count(*) FILTER (WHERE true_class = predicted_class)', 'count(*)')} AS accuracy,
              {_ratio('count(*) FILTER (WHERE is_attack AND true_class = predicted_class)', 'count(*) FILTER (WHERE is_attack)')} AS attack_recall,
              {_ratio('count(*) FILTER (WHERE is_attack AND true_class = predicted_class)', 'count(*) FILTER (WHERE is_attack)')} < 0.10 AS warn
       FROM outcomes2""",
)

TIER2_CATCH_RATE_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT attacks, missed, {_pct('missed', 'attacks')} AS missed_pct, caught, {_pct('caught', 'missed')} AS caught_pct,
              missed - caught AS past_both, {_pct('missed - caught', 'attacks')} AS past_both_pct
       FROM (SELECT count(*) FILTER (WHERE is_attack) AS attacks,
                    count(*) FILTER (WHERE is_attack AND predicted_class = 'BENIGN') AS missed,
                    count(*) FILTER (WHERE is_attack AND predicted_class = 'BENIGN' AND anomalous) AS caught
             FROM outcomes2)""",
)

TIER2_CATCH_BY_TYPE_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT true_class, missed, caught, round_even({_pct('caught', 'missed')}, 1) AS rate_pct FROM (
          SELECT true_class, count(*) AS missed, count(*) FILTER (WHERE anomalous) AS caught FROM outcomes2
          WHERE is_attack AND predicted_class = 'BENIGN' GROUP BY true_class)
       ORDER BY missed DESC, true_class""",
)

TIER2_FALSE_ALARMS_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT benign, flagged, {_pct('flagged', 'benign')} AS fa_pct FROM (
          SELECT count(*) FILTER (WHERE true_class = 'BENIGN') AS benign,
                 count(*) FILTER (WHERE true_class = 'BENIGN' AND anomalous) AS flagged FROM outcomes2)""",
)

_CAUGHT = "(coalesce(predicted_class <> 'BENIGN', true) OR anomalous)"

SYSTEM_DETECTION_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT attacks, detected, {_pct('detected', 'attacks')} AS detection_pct, benign, false_alarms,
              {_pct('false_alarms', 'benign')} AS false_alarm_pct FROM (
          SELECT count(*) FILTER (WHERE is_attack) AS attacks, count(*) FILTER (WHERE is_attack AND {_CAUGHT}) AS detected,
                 count(*) FILTER (WHERE true_class = 'BENIGN') AS benign,
                 count(*) FILTER (WHERE true_class = 'BENIGN' AND {_CAUGHT}) AS false_alarms FROM outcomes2)""",
)

ACTION_DISTRIBUTION_SQL = _with(
    OUTCOMES_CTE + """,
scoped AS (SELECT 'all' AS scope, action FROM outcomes2
           UNION ALL SELECT CASE WHEN is_attack THEN 'attack' ELSE 'benign' END, action FROM outcomes2),
grid AS (SELECT s.scope, a.action
         FROM (VALUES ('all'), ('attack'), ('benign')) s(scope),
              (VALUES ('ALLOW'), ('THROTTLE'), ('DROP'), ('HONEYPOT')) a(action))""",
    f"""SELECT g.scope, g.action, count(x.action) AS count,
              {_pct('count(x.action)', '(SELECT count(*) FROM scoped y WHERE y.scope = g.scope)')} AS pct
       FROM grid g LEFT JOIN scoped x ON x.scope = g.scope AND x.action = g.action GROUP BY g.scope, g.action""",
)

ALERT_DISTRIBUTION_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT l.alert_level, count(o.alert_level) AS count,
              {_pct('count(o.alert_level)', '(SELECT count(*) FROM outcomes2)')} AS pct
       FROM {_values('alert_level', LEVELS).replace('AS t(alert_level)', 'AS l(alert_level)')}
       LEFT JOIN outcomes2 o ON o.alert_level = l.alert_level GROUP BY l.alert_level""",
)

ALERT_CROSSTAB_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT c.true_class, l.alert_level,
              (SELECT count(*) FROM outcomes2 o WHERE o.true_class = c.true_class AND o.alert_level = l.alert_level) AS count
       FROM (SELECT DISTINCT true_class FROM outcomes2) c, {_values('alert_level', LEVELS).replace('AS t(alert_level)', 'AS l(alert_level)')}""",
)

_CORRECT = "((NOT is_attack AND action = 'ALLOW') OR (is_attack AND action <> 'ALLOW'))"

AGENT_CORRECTNESS_SQL = _with(
    OUTCOMES_CTE,
    f""", scoped AS (SELECT 'all' AS scope, * FROM outcomes2
                     UNION ALL SELECT CASE WHEN is_attack THEN 'attack' ELSE 'benign' END, * FROM outcomes2)
       SELECT s.scope, count(x.scope) AS rows, count(x.scope) FILTER (WHERE {_CORRECT}) AS correct,
              {_pct(f'count(x.scope) FILTER (WHERE {_CORRECT})', 'count(x.scope)')} AS correct_pct
       FROM {_values('scope', ['all', 'attack', 'benign']).replace('AS t(scope)', 'AS s(scope)')}
       LEFT JOIN scoped x ON x.scope = s.scope GROUP BY s.scope""",
)

ACTION_BY_ATTACK_TYPE_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT c.true_class, a.action,
              (SELECT count(*) FROM outcomes2 o WHERE o.true_class = c.true_class AND o.action = a.action) AS count,
              {_pct('(SELECT count(*) FROM outcomes2 o WHERE o.true_class = c.true_class AND o.action = a.action)',
                    '(SELECT count(*) FROM outcomes2 o WHERE o.true_class = c.true_class)')} AS pct
       FROM (SELECT DISTINCT true_class FROM outcomes2) c, {_values('action', ACTIONS).replace('AS t(action)', 'AS a(action)')}""",
)

MISSED_ATTACKS_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT true_class, attacks, allowed, {_pct('allowed', 'attacks')} AS allowed_pct FROM (
          SELECT true_class, count(*) AS attacks, count(*) FILTER (WHERE action = 'ALLOW') AS allowed
          FROM outcomes2 WHERE is_attack GROUP BY true_class
          UNION ALL
          SELECT '__all__', count(*), count(*) FILTER (WHERE action = 'ALLOW') FROM outcomes2 WHERE is_attack)""",
)

EVALUATE_AGENT_SQL = _with(
    OUTCOMES_CTE,
    f""", a AS (SELECT count(*) AS n, count(*) FILTER (WHERE {_CORRECT}) AS correct,
                  count(*) FILTER (WHERE is_attack) AS attacks, count(*) FILTER (WHERE is_attack AND action <> 'ALLOW') AS stopped,
                  count(*) FILTER (WHERE NOT is_attack) AS benign, count(*) FILTER (WHERE NOT is_attack AND action <> 'ALLOW') AS fa
                FROM outcomes2),
       t AS (SELECT action AS top_action, c AS top_count FROM (
               SELECT x.action, count(o.action) AS c, x.code FROM (VALUES ('ALLOW', 0), ('THROTTLE', 1), ('DROP', 2), ('HONEYPOT', 3)) x(action, code)
               LEFT JOIN outcomes2 o ON o.action = x.action GROUP BY x.action, x.code)
             ORDER BY c DESC, code LIMIT 1),
       r AS (SELECT n, {_pct('correct', 'n')} AS accuracy_pct, {_pct('stopped', 'attacks')} AS attack_recall_pct,
                    {_pct('fa', 'benign')} AS false_alarm_pct, top_action, {_pct('top_count', 'n')} AS top_action_pct FROM a, t)
       SELECT *, CASE WHEN top_action_pct > 90 THEN 'DEGENERATE'
                      WHEN attack_recall_pct > 70 AND false_alarm_pct < 10 THEN 'HEALTHY'
                      WHEN attack_recall_pct > 50 THEN 'PARTIALLY_LEARNED' ELSE 'WEAK' END AS verdict FROM r""",
)

_ALERTS_BODY = """SELECT detection_id, timezone('UTC', logged_at) AS logged_at,
       strftime(timezone('UTC', logged_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS alert_time, alert_level,
       predicted_class AS threat_class, round_even(confidence, 4) AS confidence, action,
       round_even(anomaly_score, 4) AS anomaly_score,
       '[NIDS ' || alert_level || '] ' || predicted_class || ' detected — action: ' || action AS subject
FROM graded WHERE alert_level IN ('ORANGE', 'RED')"""

ALERT_LOG_SQL = _with(GRADED_CTE, _ALERTS_BODY)

RECENT_ALERTS_SQL = _with(
    GRADED_CTE,
    f""", alerts AS ({_ALERTS_BODY})
       SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, detection_id DESC) AS INTEGER) AS position,
              detection_id, alert_time, alert_level, threat_class, confidence, action, anomaly_score
       FROM alerts ORDER BY logged_at DESC, detection_id DESC LIMIT 50""",
)

ALERT_COUNTS_SQL = _with(
    GRADED_CTE,
    f""", alerts AS ({_ALERTS_BODY}),
       top AS (SELECT * FROM alerts ORDER BY logged_at DESC, detection_id DESC LIMIT 200)
       SELECT count(*) FILTER (WHERE alert_level = 'RED') AS red, count(*) FILTER (WHERE alert_level = 'ORANGE') AS orange,
              count(*) AS total FROM top""",
)

LIVE_FEED_SQL = _with(
    GRADED_CTE,
    """, top AS (SELECT *, row_number() OVER (ORDER BY logged_at DESC, detection_id DESC) AS position FROM graded
                 ORDER BY logged_at DESC, detection_id DESC LIMIT 100)
       SELECT CAST(position AS INTEGER) AS position, t.detection_id,
              coalesce(regexp_replace(f.label, '^\\s+|\\s+$', '', 'g'), 'UNKNOWN') AS true_label,
              t.predicted_class, CAST(CAST(round_even(t.confidence * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS confidence_text,
              CASE WHEN t.anomalous THEN 'WARN' ELSE 'OK' END AS t2,
              coalesce(printf('%.3f', t.anomaly_score), '') AS score_text, t.action, t.alert_level, t.processing_ms
       FROM top t LEFT JOIN flow_records f ON f.record_id = t.record_id""",
)

ALERT_TIMELINE_SQL = _with(
    GRADED_CTE,
    """, top AS (SELECT * FROM graded ORDER BY logged_at DESC, detection_id DESC LIMIT 100)
       SELECT CAST(row_number() OVER (ORDER BY logged_at, detection_id) AS INTEGER) AS seq, detection_id,
              timezone('UTC', logged_at) AS logged_at, alert_level,
              CASE alert_level WHEN 'GREEN' THEN 1 WHEN 'YELLOW' THEN 2 WHEN 'ORANGE' THEN 3 WHEN 'RED' THEN 4 END AS level_ordinal
       FROM top""",
)

THREAT_CLASS_COUNTS_SQL = _with(
    GRADED_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY threats DESC, predicted_class) AS INTEGER) AS rank, predicted_class, threats
       FROM (SELECT predicted_class, count(*) AS threats FROM graded WHERE is_threat GROUP BY predicted_class)
       ORDER BY threats DESC, predicted_class LIMIT 8""",
)

LEVEL_COUNTS_SQL = _with(
    GRADED_CTE,
    f"""SELECT l.alert_level, count(g.alert_level) AS count
       FROM {_values('alert_level', LEVELS).replace('AS t(alert_level)', 'AS l(alert_level)')}
       LEFT JOIN graded g ON g.alert_level = l.alert_level GROUP BY l.alert_level""",
)

ACTION_COUNTS_SQL = _with(
    GRADED_CTE,
    f"""SELECT a.action, count(g.action) AS count
       FROM {_values('action', ACTIONS).replace('AS t(action)', 'AS a(action)')}
       LEFT JOIN graded g ON g.action = a.action GROUP BY a.action""",
)

LAST_THREAT_SQL = _with(
    GRADED_CTE,
    """SELECT detection_id, timezone('UTC', logged_at) AS logged_at,
              CASE WHEN predicted_class = 'BENIGN' THEN 'Anomaly (' || alert_level || ')' ELSE predicted_class END AS threat_class,
              confidence, action, alert_level
       FROM graded WHERE is_threat ORDER BY logged_at DESC, detection_id DESC LIMIT 1""",
)

_TRAIN_BENIGN_SCORES = """SELECT o.anomaly_score AS s FROM outcomes2 o JOIN boosted b USING (record_id)
                          WHERE b.split = 'train' AND o.true_class = 'BENIGN' AND o.anomaly_score IS NOT NULL"""

CANDIDATE_THRESHOLDS_SQL = _with(
    SPLIT_CTE + ",\n" + OUTCOMES_CTE,
    f"""SELECT CAST(unnest([5, 7, 9, 11, 13, 15]) AS INTEGER) AS percentile,
              unnest(quantile_cont(s, [0.05, 0.07, 0.09, 0.11, 0.13, 0.15])) AS threshold
       FROM ({_TRAIN_BENIGN_SCORES})""",
)


INGEST_FLOW_FILES_SQL = (
    f"SELECT record_id, source_file, line_no, host_id, timezone('UTC', ts) AS ts, {CLEAN_LABEL} AS label, "
    "map([" + ", ".join(f"'{f}'" for f in FEATURES) + "], [" + ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES)
    + f"]) AS features FROM flow_records WHERE {FINITE_PREDICATE}"
)

STREAM_ALERTS_SQL = ALERT_LOG_SQL

STREAM_KPIS_SQL = _with(
    GRADED_CTE,
    f"""SELECT count(*) AS packets, count(*) FILTER (WHERE is_threat) AS threats,
              {_pct('count(*) FILTER (WHERE is_threat)', 'count(*)')} AS threat_pct,
              coalesce(avg(processing_ms), 0.0) AS mean_latency_ms FROM graded""",
)

STREAM_MINUTE_COUNTS_SQL = _with(
    GRADED_CTE,
    """SELECT timezone('UTC', time_bucket(INTERVAL 1 MINUTE, logged_at)) AS window_start,
              timezone('UTC', time_bucket(INTERVAL 1 MINUTE, logged_at)) + INTERVAL 1 MINUTE AS window_end,
              alert_level, count(*) AS detections
       FROM graded GROUP BY ALL""",
)


DETECTION_BY_VERSION_SQL = _with(
    OUTCOMES_CTE,
    f"""SELECT o.config_version, any_value(c.threshold) AS threshold,
              count(*) FILTER (WHERE is_attack) AS attacks,
              count(*) FILTER (WHERE is_attack AND {_CAUGHT}) AS detected,
              {_pct(f'count(*) FILTER (WHERE is_attack AND {_CAUGHT})', 'count(*) FILTER (WHERE is_attack)')} AS detection_pct,
              count(*) FILTER (WHERE true_class = 'BENIGN') AS benign,
              count(*) FILTER (WHERE true_class = 'BENIGN' AND {_CAUGHT}) AS false_alarms,
              {_pct(f"count(*) FILTER (WHERE true_class = 'BENIGN' AND {_CAUGHT})", "count(*) FILTER (WHERE true_class = 'BENIGN')")} AS false_alarm_pct,
              {_pct("count(*) FILTER (WHERE true_class = 'BENIGN' AND anomalous)", "count(*) FILTER (WHERE true_class = 'BENIGN')")} AS t2_false_alarm_pct
       FROM outcomes2 o LEFT JOIN cfg c USING (config_version) GROUP BY o.config_version""",
)


_CLASS_LIST_CTE = """,
classes AS (SELECT list_sort(list_distinct(flatten(list(map_keys(class_probs))))) AS c FROM log)"""

CLASS_PROB_VECTOR_SQL = _with(
    GRADED_CTE + _CLASS_LIST_CTE,
    "SELECT detection_id, list_transform(c, lambda k: coalesce(class_probs[k], 0.0)) AS probs FROM log, classes",
)

OBSERVE_STATELESS_SQL = _with(
    GRADED_CTE + _CLASS_LIST_CTE,
    """SELECT detection_id, flatten([s, s, s, s, s]) AS observation FROM (
         SELECT detection_id,
                list_concat(list_transform(c, lambda k: coalesce(class_probs[k], 0.0)),
                            [coalesce(anomaly_score, 0.0), 0.0]) AS s
         FROM log, classes)""",
)

TOP_CLASSES_SQL = _with(
    GRADED_CTE,
    """SELECT detection_id,
              list_transform(
                list_slice(list_sort(list_transform(map_entries(class_probs),
                  lambda e: {'neg': -coalesce(e.value, -1e300), 'k': e.key, 'v': e.value})), 1, 5),
                lambda s: {'class_name': s.k, 'prob': round_even(s.v, 4)}) AS top_classes
       FROM log""",
)


OBSERVE_WINDOWED_SQL = _with(
    GRADED_CTE + _CLASS_LIST_CTE + """,
rated AS (
  SELECT *, avg(CASE WHEN predicted_class = 'BENIGN' THEN 0.0 ELSE 1.0 END) OVER (
           PARTITION BY host_id ORDER BY logged_at, detection_id ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS rate
  FROM graded
),
sig AS (
  SELECT detection_id, host_id, logged_at,
         list_concat(list_transform(c, lambda k: coalesce(class_probs[k], 0.0)),
                     [coalesce(anomaly_score, 0.0), rate]) AS s
  FROM rated, classes
)""",
    """SELECT detection_id, host_id, timezone('UTC', logged_at) AS logged_at,
              flatten([coalesce(lag(s, 4) OVER w, first_value(s) OVER w),
                       coalesce(lag(s, 3) OVER w, first_value(s) OVER w),
                       coalesce(lag(s, 2) OVER w, first_value(s) OVER w),
                       coalesce(lag(s, 1) OVER w, first_value(s) OVER w),
                       s]) AS observation
       FROM sig WINDOW w AS (PARTITION BY host_id ORDER BY logged_at, detection_id)""",
)


SWEEP_THRESHOLD_SQL = _with(
    SPLIT_CTE + ",\n" + OUTCOMES_CTE + f""",
cand AS (
  SELECT CAST(unnest([5, 7, 9, 11, 13, 15]) AS INTEGER) AS percentile,
         unnest(quantile_cont(s, [0.05, 0.07, 0.09, 0.11, 0.13, 0.15])) AS threshold
  FROM ({_TRAIN_BENIGN_SCORES})
),
calib AS (
  SELECT o.* FROM outcomes2 o JOIN boosted b USING (record_id)
  WHERE b.split = 'test' AND o.anomaly_score IS NOT NULL
),
rates AS (
  SELECT c.percentile, c.threshold,
         CASE WHEN (SELECT count(*) FROM calib WHERE is_attack AND predicted_class = 'BENIGN') = 0 THEN 100.0
              ELSE 100.0 * (SELECT count(*) FROM calib WHERE is_attack AND predicted_class = 'BENIGN'
                                                        AND anomaly_score < c.threshold)
                   / (SELECT count(*) FROM calib WHERE is_attack AND predicted_class = 'BENIGN') END AS tpr,
         CASE WHEN (SELECT count(*) FROM calib WHERE true_class = 'BENIGN') = 0 THEN 0.0
              ELSE 100.0 * (SELECT count(*) FROM calib WHERE true_class = 'BENIGN' AND anomaly_score < c.threshold)
                   / (SELECT count(*) FROM calib WHERE true_class = 'BENIGN') END AS fpr
  FROM cand c
),
winner AS (
  SELECT coalesce((SELECT percentile FROM rates WHERE fpr <= 5.0 ORDER BY tpr DESC, percentile LIMIT 1), 5) AS p
)""",
    """SELECT percentile, threshold, tpr, fpr, percentile = (SELECT p FROM winner) AS chosen,
              round(threshold, 6) AS threshold_6dp FROM rates""",
)

FIT_POLICY_TABLE_SQL = _with(
    SPLIT_CTE + ",\n" + OUTCOMES_CTE + """,
rated AS (
  SELECT detection_id, avg(CASE WHEN predicted_class = 'BENIGN' THEN 0.0 ELSE 1.0 END) OVER (
           PARTITION BY host_id ORDER BY logged_at, detection_id ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS rate
  FROM graded
),
buckets AS (
  SELECT o.predicted_class, CAST(least(9, floor(o.confidence * 10)) AS INTEGER) AS conf_decile, o.anomalous,
         CAST(least(3, floor(r.rate * 4)) AS INTEGER) AS rate_bucket, o.is_attack
  FROM outcomes2 o JOIN boosted b USING (record_id) JOIN rated r USING (detection_id)
  WHERE b.split = 'train'
),
tab AS (
  SELECT predicted_class, conf_decile, anomalous, rate_bucket, count(*) AS rows,
         avg(CAST(is_attack AS DOUBLE)) AS q
  FROM buckets GROUP BY ALL
)""",
    """SELECT predicted_class, conf_decile, anomalous, rate_bucket, rows, q AS attack_rate,
              CASE WHEN 5 - 20 * q >= greatest(5 - 20 * q, -0.5 + 5.5 * q, -2 + 10 * q, -1 + 7 * q) - 1e-12 THEN 'ALLOW'
                   WHEN -0.5 + 5.5 * q >= greatest(-0.5 + 5.5 * q, -2 + 10 * q, -1 + 7 * q) - 1e-12 THEN 'THROTTLE'
                   WHEN -2 + 10 * q >= greatest(-2 + 10 * q, -1 + 7 * q) - 1e-12 THEN 'DROP'
                   ELSE 'HONEYPOT' END AS best_action
       FROM tab""",
)


def _best_action_sql(q: str) -> str:
    return f"""CASE WHEN 5 - 20 * {q} >= greatest(5 - 20 * {q}, -0.5 + 5.5 * {q}, -2 + 10 * {q}, -1 + 7 * {q}) - 1e-12 THEN 'ALLOW'
                 WHEN -0.5 + 5.5 * {q} >= greatest(-0.5 + 5.5 * {q}, -2 + 10 * {q}, -1 + 7 * {q}) - 1e-12 THEN 'THROTTLE'
                 WHEN -2 + 10 * {q} >= greatest(-2 + 10 * {q}, -1 + 7 * {q}) - 1e-12 THEN 'DROP'
                 ELSE 'HONEYPOT' END"""


def _reward_of(action: str) -> str:
    return _REWARD.replace("CASE action ", f"CASE {action} ")


COMPARE_POLICIES_SQL = _with(
    SPLIT_CTE + ",\n" + OUTCOMES_CTE + f""",
rated AS (
  SELECT detection_id, avg(CASE WHEN predicted_class = 'BENIGN' THEN 0.0 ELSE 1.0 END) OVER (
           PARTITION BY host_id ORDER BY logged_at, detection_id ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS rate
  FROM graded
),
keyed AS (
  SELECT o.*, b.split, CAST(least(9, floor(o.confidence * 10)) AS INTEGER) AS conf_decile,
         CAST(least(3, floor(r.rate * 4)) AS INTEGER) AS rate_bucket,
         least(1.0, greatest(0.0, coalesce(1.0 - o.class_probs['BENIGN'], 1.0))) AS q
  FROM outcomes2 o JOIN boosted b USING (record_id) JOIN rated r USING (detection_id)
),
tab AS (
  SELECT predicted_class, conf_decile, anomalous, rate_bucket, avg(CAST(is_attack AS DOUBLE)) AS aq
  FROM keyed WHERE split = 'train' GROUP BY ALL
),
tested AS (
  SELECT k.is_attack, k.action AS logged_action, {_best_action_sql('k.q')} AS rule_action,
         coalesce(CASE WHEN t.aq IS NOT NULL THEN {_best_action_sql('t.aq')} END, {_best_action_sql('k.q')}) AS table_action
  FROM keyed k LEFT JOIN tab t
    ON t.predicted_class = k.predicted_class AND t.conf_decile = k.conf_decile
   AND t.anomalous = k.anomalous AND t.rate_bucket = k.rate_bucket
  WHERE k.split = 'test'
)""",
    f"""SELECT policy, count(*) AS rows, sum(r) AS total_reward, avg(r) AS mean_reward FROM (
          SELECT 'logged' AS policy, {_reward_of('logged_action')} AS r FROM tested
          UNION ALL SELECT 'expected_reward', {_reward_of('rule_action')} FROM tested
          UNION ALL SELECT 'learned_table', {_reward_of('table_action')} FROM tested)
       GROUP BY policy""",
)


FIT_POLICY_TABLE_APPLY_SQL = _with(
    GRADED_CTE + f""",
learned AS ({FIT_POLICY_TABLE_SQL}),
ruled AS ({CHOOSE_ACTION_SQL}),
placed AS (
  SELECT detection_id, predicted_class, anomalous, CAST(least(9, floor(confidence * 10)) AS INTEGER) AS conf_decile,
         CAST(least(3, floor(4 * avg(CASE WHEN predicted_class = 'BENIGN' THEN 0.0 ELSE 1.0 END) OVER (
           PARTITION BY host_id ORDER BY logged_at, detection_id ROWS BETWEEN 100 PRECEDING AND CURRENT ROW))) AS INTEGER) AS rate_bucket
  FROM graded
)""",
    """SELECT detection_id, predicted_class, conf_decile, anomalous, rate_bucket, l.best_action IS NOT NULL AS from_table,
              coalesce(l.best_action, r.best_action) AS action
       FROM placed JOIN ruled r USING (detection_id)
       LEFT JOIN learned l USING (predicted_class, conf_decile, anomalous, rate_bucket)""",
)

ALERT_INCIDENTS_SQL = _with(
    GRADED_CTE + """,
steps AS (
  SELECT *, coalesce(logged_at - lag(logged_at) OVER (PARTITION BY host_id ORDER BY logged_at, detection_id)
                     > INTERVAL 10 MINUTE, true) AS opens
  FROM graded WHERE alert_level IN ('ORANGE', 'RED')
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (
           PARTITION BY host_id ORDER BY logged_at, detection_id ROWS UNBOUNDED PRECEDING) AS incident
  FROM steps
)""",
    """SELECT host_id, timezone('UTC', min(logged_at)) AS started_at, timezone('UTC', max(logged_at)) AS ended_at,
              count(*) AS alerts, count(*) FILTER (WHERE alert_level = 'RED') AS red,
              count(*) FILTER (WHERE action = 'ALLOW') AS let_through,
              list_sort(list(DISTINCT predicted_class)) AS classes
       FROM numbered GROUP BY host_id, incident""",
)


def reference_sql() -> dict[str, str]:
    """Query name → reference SQL for every job whose result plain SQL can state."""
    found = {}
    for key, value in globals().items():
        if key.endswith("_SQL") and isinstance(value, str):
            found[key[: -len("_SQL")].lower()] = value
    return found
