"""Isolation forest (Liu, Ting and Zhou, 2008), fitted and applied per series.

Spark does the data movement:

* **Tree samples.** Each tree draws psi = min(256, n) distinct rows of its
  series.  Every (row, tree) pair gets a hashed key; the psi smallest keys
  form the tree's sample.  Only pairs below a per-series cut-off that
  leaves about one and a half times psi candidates are generated, so a series of any
  length sends at most about ``1.5 * psi * trees`` rows to the grouped fit.  A
  tree left with fewer than psi candidates (vanishingly rare) is redrawn from
  all rows of its series, so the sample is always exact.
* **Growing** runs in ``applyInArrow`` per series, in NumPy, one tree level
  at a time across all trees.  Random choices at a node are a hash of
  (seed, host, set, tree, node), so the forest does not depend on
  partitioning or row order.
* **Scoring** co-groups rows with their model.  Rows of a long series are
  split into buckets of bounded size and the model is copied once per
  bucket, so no task holds an unbounded group and models are never joined
  onto rows.

The score of a row is ``raw - offset`` where ``raw = -2 ** (-E[h(x)] / c(psi))``
and the offset is the contamination quantile of the training rows' raw
scores; the label is -1 when the score is negative.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import catalog
from fleetwatch.functions.columns import contamination_of
from fleetwatch.session import dealt, stored

SERIES = ["hostname", "feature_set"]
EULER_GAMMA = 0.5772156649015329
OVERSAMPLE = 1.5
#: Rows that are candidates for fewer trees than this travel once per tree.
FEW_TREES = 6.0
SCORE_CHUNK_ROWS = 20_000

FOREST_SCHEMA = (
    "hostname string, feature_set string, sample_size int, max_depth int, n_trees int, "
    "node_tree array<int>, node_id array<int>, node_depth array<int>, node_size array<int>, "
    "node_feature array<int>, node_threshold array<double>"
)


# ---------------------------------------------------------------- NumPy core

def average_path_length(m):
    """c(m): average path length of an unsuccessful search in a binary search
    tree of m nodes; 0 for m <= 1 and 1 for m = 2."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    big = m > 2
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    out[m == 2] = 1.0
    return out


def depth_limit(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def series_seed(seed: int, host: str, feature_set: str) -> int:
    h = hashlib.blake2b(f"{seed}\x1f{host}\x1f{feature_set}".encode("utf-8"), digest_size=8)
    return int.from_bytes(h.digest(), "little")


_C1 = np.uint64(0x9E3779B97F4A7C15)
_C2 = np.uint64(0xBF58476D1CE4E5B9)
_C3 = np.uint64(0x94D049BB133111EB)


def _mix(z):
    z = z + _C1
    z = (z ^ (z >> np.uint64(30))) * _C2
    z = (z ^ (z >> np.uint64(27))) * _C3
    return z ^ (z >> np.uint64(31))


def node_draws(base: int, tree, node):
    """Two uniforms in [0, 1) per node, a pure function of (base, tree, node)."""
    with np.errstate(over="ignore"):
        key = (np.asarray(tree, dtype=np.uint64) << np.uint64(32)) | np.asarray(node, dtype=np.uint64)
        z1 = _mix(np.uint64(base) ^ _mix(key))
        z2 = _mix(z1)
    scale = 1.0 / 9007199254740992.0
    return ((z1 >> np.uint64(11)).astype(np.float64) * scale,
            (z2 >> np.uint64(11)).astype(np.float64) * scale)


def grow_forest(X: np.ndarray, tree_of_row: np.ndarray, psi: int, base: int) -> dict:
    """Grow all trees of one series level by level.

    ``X`` holds the sampled rows of every tree stacked (m x d) and
    ``tree_of_row`` the tree of each row.  Returns flat node arrays.
    """
    max_depth = depth_limit(psi)
    m, d = X.shape
    node = np.ones(m, dtype=np.int64)
    active = np.ones(m, dtype=bool)
    out = {k: [] for k in ("tree", "node", "depth", "size", "feature", "threshold")}
    for depth in range(max_depth + 1):
        idx = np.nonzero(active)[0]
        if idx.size == 0:
            break
        key = tree_of_row[idx].astype(np.int64) * 4096 + node[idx]
        order = np.argsort(key, kind="stable")
        idx, key = idx[order], key[order]
        uniq, start, counts = np.unique(key, return_index=True, return_counts=True)
        Xs = X[idx]
        mins = np.minimum.reduceat(Xs, start, axis=0)
        maxs = np.maximum.reduceat(Xs, start, axis=0)
        nonconst = maxs > mins
        n_nc = nonconst.sum(axis=1)
        leaf = (depth == max_depth) | (counts <= 1) | (n_nc == 0)
        g_tree, g_node = uniq // 4096, uniq % 4096
        u1, u2 = node_draws(base, g_tree, g_node)
        k = np.minimum((u1 * n_nc).astype(np.int64), np.maximum(n_nc - 1, 0))
        feat = np.argmax(np.cumsum(nonconst, axis=1) > k[:, None], axis=1)
        gi = np.arange(uniq.size)
        lo, hi = mins[gi, feat], maxs[gi, feat]
        thr = lo + u2 * (hi - lo)
        thr = np.where(thr >= hi, np.nextafter(hi, -np.inf), thr)
        feat = np.where(leaf, -1, feat)
        thr = np.where(leaf, np.nan, thr)
        out["tree"].append(g_tree)
        out["node"].append(g_node)
        out["depth"].append(np.full(uniq.size, depth))
        out["size"].append(counts)
        out["feature"].append(feat)
        out["threshold"].append(thr)
        g_of_row = np.repeat(gi, counts)
        row_leaf = leaf[g_of_row]
        go_right = Xs[np.arange(idx.size), np.maximum(feat[g_of_row], 0)] > thr[g_of_row]
        node[idx] = np.where(row_leaf, node[idx], 2 * node[idx] + go_right)
        active[idx] = ~row_leaf
    res = {k: np.concatenate(v) for k, v in out.items()}
    res["max_depth"] = max_depth
    return res


class DenseForest:
    """A forest as one table of split features and thresholds per level, for vectorised
    scoring.  Node q of tree t has place ``t * 2**level + q`` in its level, so its
    children have the places 2p and 2p + 1 in the next one.  A leaf passes every row
    on to its left, so that all rows take the same number of steps."""

    def __init__(self, n_trees, max_depth, sample_size, node_tree, node_id, node_size, node_feature,
                 node_threshold):
        self.n_trees, self.psi, self.levels = int(n_trees), int(sample_size), []
        tree, node = np.asarray(node_tree, dtype=np.intp), np.asarray(node_id, dtype=np.intp)
        feature, threshold = np.asarray(node_feature, dtype=np.intp), np.asarray(node_threshold, dtype=np.float64)
        depth, leaf = np.floor(np.log2(node)).astype(np.intp), feature < 0
        place = (tree - 1) * 2 ** depth + node
        for level in range(int(max_depth)):
            features, thresholds = np.zeros(self.n_trees << level, dtype=np.intp), np.full(self.n_trees << level, np.inf)
            split = (depth == level) & ~leaf
            features[place[split]], thresholds[place[split]] = feature[split], threshold[split]
            self.levels.append((features, thresholds))
        self.length = np.zeros(self.n_trees << int(max_depth))
        self.length[place[leaf] << (int(max_depth) - depth[leaf])] = (depth + average_path_length(node_size))[leaf]

    def raw_scores(self, X: np.ndarray, chunk: int = 64) -> np.ndarray:
        n = X.shape[0]
        out = np.empty(n)
        if self.psi <= 1:
            out[:] = -0.5
            return out
        c_psi = float(average_path_length(self.psi))
        for s in range(0, n, chunk):
            Xc = np.ascontiguousarray(X[s:s + chunk])
            first = np.arange(Xc.shape[0], dtype=np.intp)[:, None] * Xc.shape[1]
            place = np.repeat(np.arange(self.n_trees, dtype=np.intp)[None, :], Xc.shape[0], axis=0)
            for features, thresholds in self.levels:
                right = Xc.take(features.take(place) + first) > thresholds.take(place)
                place += place
                place += right
            out[s:s + chunk] = -np.power(2.0, -self.length.take(place).mean(axis=1) / c_psi)
        return out


def _flat(col: pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists of a column, one after the other."""
    return pc.list_flatten(col).to_numpy()


def _matrix(col: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length, as rows of a matrix."""
    return _flat(col).reshape(len(col), -1) if len(col) else np.zeros((0, 0))


def smallest_keys(lens: np.ndarray, trees: np.ndarray, keys: np.ndarray, sample_ids: np.ndarray, psi: int):
    """Per tree, the psi candidate rows with the smallest (key, sample_id).

    Row i has the next ``lens[i]`` of the (tree, key) pairs.  Returns (row index,
    tree) arrays of the chosen pairs."""
    rows = np.repeat(np.arange(len(lens)), lens)
    sid_rank = np.argsort(np.argsort(sample_ids, kind="stable"), kind="stable")
    order = np.lexsort((sid_rank[rows], keys, trees))
    rows, trees = rows[order], trees[order]
    first = np.searchsorted(trees, trees, side="left")
    keep = np.arange(trees.size) - first < psi
    return rows[keep], trees[keep]


def pick_tree_samples(tree_lists, sample_ids: np.ndarray, psi: int):
    """:func:`smallest_keys` of rows that hold their candidates as lists of
    (tree, key) pairs."""
    lens = np.fromiter((len(t) for t in tree_lists), dtype=np.int64, count=len(tree_lists))
    trees, keys = (np.array([p[name] for t in tree_lists for p in t], dtype=np.int64) for name in ("tree", "key"))
    return smallest_keys(lens, trees, keys, sample_ids, psi)


def fit_group(seed: int):
    """Grouped-map function: the candidate rows of one series -> one forest row."""

    def fit(rows: pa.Table) -> pa.Table:
        host, fset, psi, n_trees = (rows[c][0].as_py() for c in ("hostname", "feature_set", "sample_size", "n_trees"))
        picked, trees = smallest_keys(pc.list_value_length(rows["trees"]).to_numpy(), _flat(rows["trees"]), _flat(rows["keys"]),
                                      rows["sample_id"].to_numpy().astype(str), psi)
        f = grow_forest(_matrix(rows["scaled"])[picked], trees, psi, series_seed(seed, host, fset))
        nodes = {f"node_{k}": pa.array([f[k].astype(np.int32)]) for k in ("tree", "depth", "size", "feature")}
        nodes["node_id"] = pa.array([f["node"].astype(np.int32)])
        return pa.table({"hostname": [host], "feature_set": [fset],
                         **{k: pa.array([v], pa.int32()) for k, v in (("sample_size", psi), ("max_depth", f["max_depth"]), ("n_trees", n_trees))},
                         **nodes, "node_threshold": pa.array([f["threshold"]])})

    return fit


def _score_cogroup(rows: pa.Table, model: pa.Table) -> pa.Table:
    if len(rows) == 0 or len(model) == 0:
        return pa.table({})
    n_trees, max_depth, psi = (model[c][0].as_py() for c in ("n_trees", "max_depth", "sample_size"))
    forest = DenseForest(n_trees, max_depth, psi, *[_flat(model[f"node_{k}"][:1]) for k in ("tree", "id", "size", "feature", "threshold")])
    out = rows.select(["hostname", "feature_set", "sample_id", "ts", "minute"])
    return out.append_column("raw", pa.array(forest.raw_scores(_matrix(rows["scaled"]))))


SCORE_SCHEMA = "hostname string, feature_set string, sample_id string, ts timestamp, minute timestamp, raw double"


# ---------------------------------------------------------------- Spark side

def tree_samples(scaled: DataFrame, seed: int, n_trees: int = catalog.N_TREES,
                 max_samples: int = catalog.MAX_SAMPLES, oversample: float = OVERSAMPLE) -> DataFrame:
    """Candidate rows for the trees of each series.

    Every (row, tree) pair has a hashed key; a tree's sample is its psi
    smallest keys.  A row keeps the (tree, key) pairs whose key falls below
    the series' cut-off, chosen to leave about ``oversample * psi``
    candidates per tree, and rows with no candidate are dropped.  Each row
    travels once, with its candidate list, or once per candidate in a series so
    long that a row has few of them; the final pick of psi per tree is
    made inside the grouped fit.  Trees whose candidates fall short of psi
    get every row of the series as a candidate, so the sample is exact.
    Columns: hostname, feature_set, sample_id, scaled, cand, n_train,
    sample_size, n_trees.
    """
    share = F.lit(oversample) * F.col("sample_size") / F.col("n_train")
    counts = scaled.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_train"))
    counts = counts.withColumn("sample_size", F.least(F.col("n_train"), F.lit(max_samples)).cast("int"))
    # keys are spread evenly over all longs; without a cut-off every row is a candidate
    counts = counts.withColumn("_cut", F.when(share < 1.0, ((share * 2 - 1) * F.lit(2.0 ** 63)).cast("long")))
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))

    def key(tree):
        return F.xxhash64(F.lit(seed), tree, F.col("sample_id"))

    columns = [*SERIES, "sample_id", "scaled", "cand", "n_train", "sample_size", F.lit(n_trees).alias("n_trees")]
    def pairs(chosen):
        return F.transform(chosen, lambda t: F.struct(t.alias("tree"), key(t).alias("key")))

    rows = scaled.select(*SERIES, "sample_id", "scaled").join(F.broadcast(counts), SERIES)
    # a row of a long series is drawn for few trees: each pair is a row of its own, found much faster than in a list
    long = F.col("_cut").isNotNull() & (share * n_trees < FEW_TREES)
    single = rows.where(long).select("*", F.explode(trees).alias("_tree")).where(key(F.col("_tree")) < F.col("_cut"))
    single = single.withColumn("cand", F.array(F.struct(F.col("_tree").alias("tree"), key(F.col("_tree")).alias("key"))))
    # as the output of a generator the list is made once, not again for each of its uses
    drawn = pairs(F.when(F.col("_cut").isNull(), trees).otherwise(F.filter(trees, lambda t: key(t) < F.col("_cut"))))
    listed = rows.where(~long).select("*", F.explode(F.array(drawn)).alias("cand")).where(F.size("cand") > 0)
    found = stored(listed.select(*columns).unionByName(single.select(*columns)), "tree-candidates")

    have = found.select(*SERIES, F.explode("cand.tree").alias("tree")).groupBy(*SERIES, "tree").agg(F.count(F.lit(1)).alias("_c"))
    all_trees = counts.where(F.col("_cut").isNotNull()).select(*SERIES, "sample_size", F.explode(trees).alias("tree"))
    short = (all_trees.join(have, [*SERIES, "tree"], "left")
             .where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("sample_size"))
             .groupBy(*SERIES).agg(F.collect_list("tree").alias("_short")))
    short = stored(short, "short-trees")
    again = rows.join(F.broadcast(short), SERIES).withColumn("cand", pairs(F.filter(
        trees, lambda t: (key(t) < F.col("_cut")) | F.array_contains("_short", t))))
    return found.join(F.broadcast(short.select(*SERIES)), SERIES, "left_anti").unionByName(again.select(*columns))


def grow(candidates: DataFrame, seed: int) -> DataFrame:
    """One forest row per series (flat node arrays)."""
    cols = candidates.select(*SERIES, "sample_id", "scaled", F.col("cand.tree").alias("trees"), F.col("cand.key").alias("keys"),
                             "sample_size", "n_trees")
    return dealt(cols, SERIES).groupBy(*SERIES).applyInArrow(fit_group(seed), FOREST_SCHEMA)


def raw_scores(scaled: DataFrame, forests: DataFrame, chunk_rows: int = SCORE_CHUNK_ROWS) -> DataFrame:
    """Raw anomaly score of every row with its series' forest.

    Rows of a series are spread over ``ceil(n / chunk_rows)`` buckets and the
    forest is copied to each bucket; the co-group then holds at most about
    ``chunk_rows`` rows and one forest per task.
    """
    n = scaled.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"))
    n = n.withColumn("_b", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(chunk_rows))).cast("int"))
    forest_cols = ["n_trees", "max_depth", "sample_size", "node_tree", "node_id", "node_size",
                   "node_feature", "node_threshold"]
    models = (forests.select(*SERIES, *forest_cols).join(n, SERIES)
              .select(*SERIES, F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("bucket"), *forest_cols))
    rows = (scaled.select(*SERIES, "sample_id", "ts", "minute", "scaled").join(F.broadcast(n.select(*SERIES, "_b")), SERIES)
            .withColumn("bucket", F.pmod(F.xxhash64("sample_id"), F.col("_b")).cast("int")).drop("_b"))
    keys = [*SERIES, "bucket"]
    return dealt(rows, keys).groupBy(*keys).cogroup(dealt(models, keys).groupBy(*keys)).applyInArrow(_score_cogroup, SCORE_SCHEMA)


def offsets(raw: DataFrame) -> DataFrame:
    """The contamination quantile of each series' training raw scores, by
    Spark's exact ``percentile`` (linear interpolation).  It keeps a count per
    distinct score, so repeated rows cost nothing."""
    cont = contamination_of(F.col("feature_set"))
    q_def = F.percentile("raw", F.lit(catalog.CONTAMINATION_DEFAULT))
    q_sum = F.percentile("raw", F.lit(catalog.CONTAMINATION_SUMMARY))
    g = raw.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_train"), q_def.alias("_qd"), q_sum.alias("_qs"))
    g = g.withColumn("contamination", cont)
    return g.select(*SERIES, "n_train", "contamination",
                    F.when(F.col("feature_set").isin(*catalog.SUMMARY_SETS), F.col("_qs"))
                    .otherwise(F.col("_qd")).cast("double").alias("score_offset"))


#: Ranks of the quantile summary are off by at most one part in so many.
SUMMARY_ACCURACY = 100_000


def summary_offsets(raw: DataFrame) -> DataFrame:
    """:func:`offsets` for series too long to hold every score.  Each task
    summarizes the scores it has, and summaries merge; one keeps at most some
    hundred thousand scores, however long the series."""
    quantiles = [F.percentile_approx("raw", c, SUMMARY_ACCURACY) for c in (catalog.CONTAMINATION_DEFAULT, catalog.CONTAMINATION_SUMMARY)]
    g = raw.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_train"), quantiles[0].alias("_qd"), quantiles[1].alias("_qs"))
    return g.select(*SERIES, "n_train", contamination_of(F.col("feature_set")).alias("contamination"),
                    F.when(F.col("feature_set").isin(*catalog.SUMMARY_SETS), F.col("_qs")).otherwise(F.col("_qd")).alias("score_offset"))


def apply_offset(raw: DataFrame, offs: DataFrame) -> DataFrame:
    """score = raw - offset, label -1 when the score is negative."""
    j = raw.join(F.broadcast(offs.select(*SERIES, "score_offset")), SERIES)
    score = F.col("raw") - F.col("score_offset")
    return j.withColumn("score", score).withColumn(
        "label", F.when(F.col("score") < 0, F.lit(-1)).otherwise(F.lit(1)))


def forest_nodes(forests: DataFrame) -> DataFrame:
    """One row per tree node, feature named from the model's feature_names."""
    cols = F.arrays_zip(F.col("node_tree").alias("tree"), F.col("node_id").alias("node"),
                        F.col("node_depth").alias("depth"), F.col("node_size").alias("size"),
                        F.col("node_feature").alias("f"), F.col("node_threshold").alias("threshold"))
    ex = forests.select(F.col("hostname").alias("host"), "feature_set", "feature_names", F.explode(cols).alias("z"))
    is_leaf = F.col("z.f") < 0
    return ex.select(
        "host", "feature_set", F.col("z.tree").alias("tree"), F.col("z.node").alias("node"),
        F.col("z.depth").alias("depth"), F.col("z.size").alias("size"), is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("feature_names")[F.col("z.f")]).alias("feature"),
        F.when(~is_leaf, F.col("z.threshold")).alias("threshold"))
