"""The feature catalog: which metric sets and leaves feed the models.

Five metric sets hold the 28 model features.  Within a set the features are
ordered by their full dotted path, compared as text, so training and scoring
always agree on the column order (``m15`` sorts before ``m5``).  A sixth
model, ``ALL``, sees the five lists concatenated in set order.
"""

from __future__ import annotations

# The five metric sets, in model order.
FEATURE_SETS = ("cpu", "memory", "load", "socket_summary", "process_summary")

# The joint model over all five sets.
JOINT_SET = "ALL"

# All six models, in report order.
MODEL_SETS = FEATURE_SETS + (JOINT_SET,)

# The document set used only to discover production hosts.
UPTIME_SET = "uptime"

# The purpose value that marks a production host, compared exactly.
PROD = "PROD"

# Model features per set: the leaves of the agent document, as dotted paths,
# sorted as text within each set.
SET_FEATURES = {
    "cpu": (
        "system.cpu.idle.pct",
        "system.cpu.iowait.pct",
        "system.cpu.irq.pct",
        "system.cpu.nice.pct",
        "system.cpu.softirq.pct",
        "system.cpu.steal.pct",
        "system.cpu.system.pct",
        "system.cpu.total.pct",
        "system.cpu.user.pct",
    ),
    "memory": (
        "system.memory.actual.free",
        "system.memory.hugepages.used.pct",
        "system.memory.swap.used.pct",
    ),
    "load": (
        "system.load.m1",
        "system.load.m15",
        "system.load.m5",
    ),
    "socket_summary": (
        "system.socket.summary.all.count",
        "system.socket.summary.tcp.all.close_wait",
        "system.socket.summary.tcp.all.count",
        "system.socket.summary.tcp.all.established",
        "system.socket.summary.tcp.all.listening",
        "system.socket.summary.tcp.all.time_wait",
    ),
    "process_summary": (
        "system.process.summary.dead",
        "system.process.summary.idle",
        "system.process.summary.running",
        "system.process.summary.sleeping",
        "system.process.summary.stopped",
        "system.process.summary.total",
        "system.process.summary.zombie",
    ),
}

ALL_FEATURES = tuple(f for s in FEATURE_SETS for f in SET_FEATURES[s])

# Share of training rows expected to be anomalous: the two summary sets are
# quieter, so their forests flag fewer rows.
CONTAMINATION_DEFAULT = 0.005
CONTAMINATION_SUMMARY = 0.0007
SUMMARY_SETS = ("socket_summary", "process_summary")

# Scores strictly below this raise an alert; labels use 0.
ALERT_THRESHOLD = -0.1

# Chart legend names: the two summary sets are shortened.
SHORT_NAMES = {
    "cpu": "cpu",
    "memory": "memory",
    "load": "load",
    "socket_summary": "socket",
    "process_summary": "process",
    "ALL": "ALL",
}

# Isolation forest settings: number of trees and the largest tree sample.
N_TREES = 100
MAX_SAMPLES = 256

# Caps on rows per series (oldest kept) and on hosts per discovery.
SERIES_CAP = 50_000
HOST_CAP = 10_000

# Default windows.
TRAIN_LOOKBACK_DAYS = 30
SCORE_LOOKBACK_MINUTES = 5
RETENTION_DAYS = 120

# Prefix of the daily score index names.
SCORE_INDEX_PREFIX = "anomaly-scores-"


def contamination(feature_set: str) -> float:
    return CONTAMINATION_SUMMARY if feature_set in SUMMARY_SETS else CONTAMINATION_DEFAULT


def set_width(feature_set: str) -> int:
    if feature_set == JOINT_SET:
        return len(ALL_FEATURES)
    return len(SET_FEATURES[feature_set])
