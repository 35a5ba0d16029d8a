"""Which words mark the episodes of an entity, and which episodes read alike.

Rows are compared by their L2-normalized TF-IDF weights, averaged over groups of rows. A row
without a term counts as 0 in its mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstscope.config import ship_package
from burstscope.functions.stats import safe_ratio
from burstscope.operators import textfeatures

# Episodes per side of one similarity task: two such matrices over 20,000 terms take 160 MB.
EPISODES_PER_BLOCK = 512


def weight_sums(rows: DataFrame, id_col: str, text: str, by: Sequence[str], vocab_idf: DataFrame) -> DataFrame:
    """Summed weight ``total`` of each vocabulary term over the rows of each group ``by``.

    The group travels inside the row's key, so weights are summed where they are computed and
    never joined back to their rows.
    """
    keyed = rows.select(F.struct(id_col, *by).alias("key"), text)
    counts = textfeatures.term_counts(textfeatures.tokenize(keyed, "key", text), "key")
    weights = textfeatures.tfidf_long(counts, vocab_idf, "key")
    return weights.groupBy(*[F.col("key")[c].alias(c) for c in by], "term", "index").agg(F.sum("weight").alias("total"))


def episode_terms_by_entity(sums: DataFrame, sizes: DataFrame, entity: str, top: int = 12) -> DataFrame:
    """The ``top`` terms of each entity whose mean weight on episode days most exceeds that on other days.

    ``sums`` has the summed weights by entity and ``label``; ``sizes`` the rows ``n1`` and ``n0`` of
    both labels per entity. Ties at nine decimals go by term; terms without an excess are left out.
    """
    each = sums.groupBy(entity, "term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("total"))).alias("s1"), F.sum(F.when(F.col("label") == 0, F.col("total"))).alias("s0"))
    means = each.join(sizes, entity).select(
        entity, "term", F.coalesce(safe_ratio("s1", "n1"), F.lit(0.0)).alias("episode_weight"),
        F.coalesce(safe_ratio("s0", "n0"), F.lit(0.0)).alias("other_weight"))
    excess = means.withColumn("excess", F.col("episode_weight") - F.col("other_weight")).where(F.round("excess", 9) > 0)
    place = Window.partitionBy(entity).orderBy(F.desc(F.round("excess", 9)), "term")
    return excess.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select(
        entity, "rank", "term", "episode_weight", "other_weight", "excess")


def episode_vectors(sums: DataFrame, sizes: DataFrame, entity: str) -> DataFrame:
    """One sparse vector per episode: mean weights on its days minus those on the entity's ordinary days.

    Both inputs are grouped by entity and ``first_day``, which is null for ordinary days. Differences
    below 1e-12 are rounding and count as 0; an episode with nothing else has no vector.
    """
    # A null-safe match on the first day, written so that the join keeps plain keys.
    sizes = sizes.select(F.col(entity).alias("_entity"), F.col("first_day").alias("_first"), "n")
    means = sums.join(sizes, (F.col(entity) == F.col("_entity")) & F.col("first_day").eqNullSafe(F.col("_first"))).select(
        entity, "first_day", "index", (F.col("total") / F.col("n")).alias("value"))
    own = means.where("first_day IS NOT NULL")
    usual = means.where("first_day IS NULL").select(entity, "index", (-F.col("value")).alias("value"))
    episodes = sizes.where("_first IS NOT NULL").select(F.col("_entity").alias(entity), F.col("_first").alias("first_day"))
    less_usual = episodes.join(usual, entity).select(*own.columns)
    values = own.unionByName(less_usual).groupBy(entity, "first_day", "index").agg(F.round(F.sum("value"), 12).alias("value"))
    return values.where("value != 0").groupBy(entity, "first_day").agg(
        F.sort_array(F.collect_list(F.struct("index", "value"))).alias("terms")).select(
        entity, "first_day", F.col("terms.index").alias("indices"), F.col("terms.value").alias("weights"))


def most_similar(vectors: DataFrame, entity: str, top: int = 5) -> DataFrame:
    """The ``top`` episodes of other entities with the highest cosine to each episode.

    Episodes are dealt into blocks. A task multiplies two blocks and returns only the best matches of
    each episode, so pairs of episodes are never rows. ``vectors`` is read twice: store it first.
    """
    ship_package(vectors.sparkSession)
    blocks = -(-vectors.count() // EPISODES_PER_BLOCK)
    block = F.pmod(F.xxhash64(entity, "first_day"), F.lit(max(1, blocks))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))
    pairs = vectors.select(F.col(entity).alias("entity"), "first_day", "indices", "weights", block.alias("block")).select("*", other.alias("other"))
    dealt = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def matches(batches: pd.DataFrame) -> pd.DataFrame:
        return _block_matches(batches, top)

    schema = "entity string, first_day date, other_entity string, other_first_day date, similarity double"
    found = dealt.drop("other").groupBy("low", "high").applyInPandas(matches, schema)
    place = Window.partitionBy("entity", "first_day").orderBy(F.desc(F.round("similarity", 9)), "other_entity", "other_first_day")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select(
        F.col("entity").alias(entity), "first_day", "rank", F.col("other_entity").alias(f"other_{entity}"), "other_first_day", "similarity")


def _block_matches(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """The best matches between the episodes of two blocks, or within one, in both directions."""
    rows = rows.sort_values(["entity", "first_day"], ignore_index=True)
    used, columns = np.unique(np.concatenate(rows["indices"].to_list()), return_inverse=True)
    matrix = np.zeros((len(rows), len(used)))
    matrix[np.repeat(np.arange(len(rows)), rows["indices"].str.len()), columns] = np.concatenate(rows["weights"].to_list())
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    low = (rows["block"] == rows["low"]).to_numpy()
    high = (rows["block"] == rows["high"]).to_numpy()
    cosines = np.clip(matrix[low] @ matrix[high].T, -1.0, 1.0)
    found = list(_best(rows[low], rows[high], cosines, top))
    if rows["low"].iat[0] != rows["high"].iat[0]:
        found += _best(rows[high], rows[low], cosines.T, top)
    return pd.DataFrame(found, columns=["entity", "first_day", "other_entity", "other_first_day", "similarity"])


def _best(left: pd.DataFrame, right: pd.DataFrame, cosines: np.ndarray, top: int) -> Iterator[tuple]:
    """Each left episode's ``top`` right episodes of other entities; ties keep the order of ``right``."""
    names, days = right["entity"].to_numpy(), right["first_day"].to_numpy()
    for entity, day, row in zip(left["entity"], left["first_day"], cosines):
        others = np.flatnonzero(names != entity)
        for i in others[np.argsort(-row[others].round(9), kind="stable")[:top]]:
            yield entity, day, names[i], days[i], float(row[i])
