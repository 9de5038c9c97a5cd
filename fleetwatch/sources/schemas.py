"""Declared schemas of the landing tables.  Reading with a declared schema
skips inference and lets Catalyst prune nested fields at the scan."""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
L = T.LongType()
S = T.StringType()


def _pct():
    return T.StructType([T.StructField("pct", D)])


def _struct(**fields):
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


CPU = _struct(cores=L, user=_pct(), system=_pct(), iowait=_pct(), idle=_pct(), nice=_pct(),
              irq=_pct(), softirq=_pct(), steal=_pct(), total=_pct())
MEMORY = _struct(
    total=L,
    actual=_struct(free=L, used=_pct()),
    swap=_struct(total=L, used=_pct()),
    hugepages=_struct(total=L, used=_pct()),
)
LOAD = _struct(m1=D, m5=D, m15=D, cores=L)
SOCKET = _struct(summary=_struct(
    all=_struct(count=L),
    tcp=_struct(all=_struct(listening=L, established=L, close_wait=L, time_wait=L, count=L)),
    udp=_struct(all=_struct(count=L)),
))
PROCESS = _struct(summary=_struct(running=L, sleeping=L, stopped=L, zombie=L, idle=L, dead=L,
                                  unknown=L, total=L))
UPTIME = _struct(duration=_struct(ms=L))

METRIC_DOCS = T.StructType([
    T.StructField("sample_id", S),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("beat", _struct(hostname=S, name=S, version=S)),
    T.StructField("metricset", _struct(module=S, name=S, rtt=L)),
    T.StructField("service", _struct(aim_of_use=S)),
    T.StructField("system", _struct(cpu=CPU, memory=MEMORY, load=LOAD, socket=SOCKET,
                                     process=PROCESS, uptime=UPTIME)),
    T.StructField("tags", T.ArrayType(S)),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])

_SCORE_COLS = []
for _s in ("cpu", "memory", "load", "socket_summary", "process_summary", "ALL"):
    _SCORE_COLS += [T.StructField(f"{_s}_score", D), T.StructField(f"{_s}_label", L)]

SCORE_HISTORY = T.StructType([
    T.StructField("doc_id", S),
    T.StructField("index_name", S),
    T.StructField("hostname", S),
    T.StructField("event_time", T.TimestampType()),
    *_SCORE_COLS,
])

ALERT_STORE = T.StructType([
    T.StructField("id", L),
    T.StructField("hostname", S),
    T.StructField("feature", S),
    T.StructField("status", T.IntegerType()),
    T.StructField("score", D),
    T.StructField("DATETIME", T.TimestampType()),
])
