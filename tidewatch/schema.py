"""Names, types and fixed tables of the flow-threat detector.

Everything here is a constant the rest of the library shares: the 78 canonical
flow features in export order, the 20-feature anomaly subset, the declared
schemas of the input tables, the response actions, alert levels and the reward
table of the response policy.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 78 flow features of the flow-meter export, canonical lower-snake names,
# in export order.  Position in this list is the feature position everywhere
# (scaler rows, scaled arrays, explanations).
FEATURES: list[str] = [
    "destination_port", "flow_duration", "total_fwd_packets", "total_backward_packets",
    "total_length_of_fwd_packets", "total_length_of_bwd_packets",
    "fwd_packet_length_max", "fwd_packet_length_min", "fwd_packet_length_mean", "fwd_packet_length_std",
    "bwd_packet_length_max", "bwd_packet_length_min", "bwd_packet_length_mean", "bwd_packet_length_std",
    "flow_bytes_per_s", "flow_packets_per_s",
    "flow_iat_mean", "flow_iat_std", "flow_iat_max", "flow_iat_min",
    "fwd_iat_total", "fwd_iat_mean", "fwd_iat_std", "fwd_iat_max", "fwd_iat_min",
    "bwd_iat_total", "bwd_iat_mean", "bwd_iat_std", "bwd_iat_max", "bwd_iat_min",
    "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags",
    "fwd_header_length", "bwd_header_length", "fwd_packets_per_s", "bwd_packets_per_s",
    "min_packet_length", "max_packet_length", "packet_length_mean", "packet_length_std",
    "packet_length_variance",
    "fin_flag_count", "syn_flag_count", "rst_flag_count", "psh_flag_count",
    "ack_flag_count", "urg_flag_count", "cwe_flag_count", "ece_flag_count",
    "down_up_ratio", "average_packet_size", "avg_fwd_segment_size", "avg_bwd_segment_size",
    "fwd_header_length_1",
    "fwd_avg_bytes_per_bulk", "fwd_avg_packets_per_bulk", "fwd_avg_bulk_rate",
    "bwd_avg_bytes_per_bulk", "bwd_avg_packets_per_bulk", "bwd_avg_bulk_rate",
    "subflow_fwd_packets", "subflow_fwd_bytes", "subflow_bwd_packets", "subflow_bwd_bytes",
    "init_win_bytes_forward", "init_win_bytes_backward", "act_data_pkt_fwd", "min_seg_size_forward",
    "active_mean", "active_std", "active_max", "active_min",
    "idle_mean", "idle_std", "idle_max", "idle_min",
]

# Features the export writes as whole numbers (bigint); the rest are double.
WHOLE_FEATURES: frozenset[str] = frozenset({
    "destination_port", "flow_duration", "total_fwd_packets", "total_backward_packets",
    "total_length_of_fwd_packets", "total_length_of_bwd_packets",
    "fwd_packet_length_max", "fwd_packet_length_min", "bwd_packet_length_max", "bwd_packet_length_min",
    "flow_iat_max", "flow_iat_min", "fwd_iat_total", "fwd_iat_max", "fwd_iat_min",
    "bwd_iat_total", "bwd_iat_max", "bwd_iat_min",
    "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags",
    "fwd_header_length", "bwd_header_length", "min_packet_length", "max_packet_length",
    "fin_flag_count", "syn_flag_count", "rst_flag_count", "psh_flag_count",
    "ack_flag_count", "urg_flag_count", "cwe_flag_count", "ece_flag_count",
    "down_up_ratio", "fwd_header_length_1",
    "fwd_avg_bytes_per_bulk", "fwd_avg_packets_per_bulk", "fwd_avg_bulk_rate",
    "bwd_avg_bytes_per_bulk", "bwd_avg_packets_per_bulk", "bwd_avg_bulk_rate",
    "subflow_fwd_packets", "subflow_fwd_bytes", "subflow_bwd_packets", "subflow_bwd_bytes",
    "init_win_bytes_forward", "init_win_bytes_backward", "act_data_pkt_fwd", "min_seg_size_forward",
    "active_max", "active_min", "idle_max", "idle_min",
})

# The 20 features the isolation forest (tier 2) sees.
ANOMALY_FEATURES: list[str] = [
    "flow_duration", "total_fwd_packets", "total_backward_packets",
    "fwd_packet_length_max", "fwd_packet_length_min", "fwd_packet_length_mean",
    "bwd_packet_length_max", "bwd_packet_length_min", "bwd_packet_length_mean",
    "flow_bytes_per_s", "flow_packets_per_s",
    "flow_iat_mean", "flow_iat_max", "flow_iat_min",
    "fwd_header_length", "bwd_header_length", "packet_length_variance",
    "average_packet_size", "avg_fwd_segment_size", "avg_bwd_segment_size",
]

BENIGN = "BENIGN"
NULL_LABEL = "nan"

# Response actions by code; any other code (or null) is treated as DROP.
ACTIONS: list[str] = ["ALLOW", "THROTTLE", "DROP", "HONEYPOT"]
DEFAULT_ACTION = "DROP"

# Alert levels, lowest to highest; their 1-based position is the plotting ordinal.
LEVELS: list[str] = ["GREEN", "YELLOW", "ORANGE", "RED"]

# Predicted classes that always raise a RED alert.
RED_CLASSES: list[str] = ["DDoS", "DoS GoldenEye", "DoS Hulk", "Heartbleed"]

# Reward of each action [ALLOW, THROTTLE, DROP, HONEYPOT] for BENIGN traffic and for attacks.
BENIGN_REWARDS: list[float] = [5.0, -0.5, -2.0, -1.0]
ATTACK_REWARDS: list[float] = [-15.0, 5.0, 8.0, 6.0]

# Settings-file keys.
KEY_PERCENTILE = "OPTIMAL_OPERATIONAL_PERCENTILE"
KEY_THRESHOLD = "SECURITY_THRESHOLD"
KEY_BENIGN_INDEX = "BENIGN_INDEX"

# Split and sampling constants of the training job.
TRAIN_FRACTION = 0.8
RARE_THRESHOLD = 500
MIN_TRAIN_ROWS = 300
MOVABLE_FRACTION = 0.8
TEST_SAMPLE_RATIO = 0.25
DEFAULT_SAMPLE_SIZE = 150_000
DEFAULT_SEED = 42

# Threshold sweep: candidate percentiles of BENIGN training scores, false-alarm budget in percent.
SWEEP_PERCENTILES: list[int] = [5, 7, 9, 11, 13, 15]
FPR_BUDGET = 5.0

# Rolling threat-rate frame (current row plus this many preceding rows) and observation width.
ROLLING_PRECEDING = 100
OBSERVATION_SLOTS = 5


def _feature_type(name: str) -> T.DataType:
    return T.LongType() if name in WHOLE_FEATURES else T.DoubleType()


FLOW_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("flow_key", T.StringType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
    + [T.StructField(f, _feature_type(f)) for f in FEATURES]
    + [T.StructField("label", T.StringType())]
)

PACKET_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

DETECTION_LOG_SCHEMA = T.StructType([
    T.StructField("detection_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("config_version", T.LongType()),
    T.StructField("class_probs", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("action_code", T.IntegerType()),
    T.StructField("processing_ms", T.DoubleType()),
])

DETECTOR_SETTINGS_SCHEMA = T.StructType([
    T.StructField("config_version", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "flow_records": FLOW_RECORDS_SCHEMA,
    "packet_requests": PACKET_REQUESTS_SCHEMA,
    "detection_log": DETECTION_LOG_SCHEMA,
    "detector_settings": DETECTOR_SETTINGS_SCHEMA,
}
