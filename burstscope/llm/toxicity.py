"""Toxicity by weak supervision: many voters, a label model, and a linear classifier.

Lexicons and patterns vote on a bounded sample of documents. A generative model with a
latent class explains the votes: each voter depends on the class and on the one other voter
it is most tied to given the class, so correlated voters do not count twice. Known labels
fix the class of their rows. The posterior labels train a sparse logistic regression on the
documents' words, which scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstscope.llm.samples import draw_labelled

#: Words of contempt in English, German, French and Spanish, by the kind of insult.
LEXICONS = {
    "fool": "idiot moron imbecile fool cretin dunce dumbass halfwit trottel dummkopf imbécile crétin idiota imbécil",
    "stupid": "stupid dumb brainless mindless clueless dumm blöd stupide bête estúpido tonto",
    "loser": "loser failure nobody coward wimp versager feigling raté lâche perdedor cobarde",
    "clown": "clown joke buffoon puppet shill troll witzfigur bouffon payaso",
    "worthless": "worthless useless pointless hopeless pathetic wertlos nutzlos erbärmlich minable inútil patético",
    "filth": "scum trash garbage filth vermin parasite rat pig abschaum müll ordure racaille escoria basura",
    "disgust": "disgusting revolting repulsive vile sickening ekelhaft widerlich dégoûtant asqueroso repugnante",
    "hatred": "hate despise loathe hateful hass haine odio",
    "profanity": "damn crap bastard asshole bullshit scheiße arschloch merde connard mierda cabrón",
    "threat": "kill die hurt destroy punish umbringen crever matar",
}
PATTERNS = {
    "told to leave": r"(?i)\b(?:shut up|get lost|go away|drop dead)\b",
    "called a name": r"(?i)\byou(?:'re| are)? (?:an? |all |such )*(?:idiot|moron|loser|clown|scum|trash|stupid|pathetic|worthless)",
    "shouting": r"(?<![A-Z])(?:[A-Z]{4,}+[ !]++){4}",
    "exclaiming": r"!{3,}",
}
_WORDS = r"[\p{L}]+(?:'[\p{L}]+)?"


def words(text: Column) -> Column:
    """Distinct lower-cased words; none for a null text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORDS), F.lit(0)))


def fit_label_model(votes: np.ndarray, count: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of class 1 for each row of distinct 0/1 ``votes``, by expectation maximization.

    ``count`` says how many documents a row stands for, ``known`` is 0, 1 or NaN. Without
    any known label, rows with more votes start out likelier.
    """
    labelled = ~np.isnan(known)
    fired = votes.sum(axis=1)
    belief = np.where(labelled, np.nan_to_num(known), np.clip(fired / 3, 0.02, 0.98))
    voters = votes.shape[1]
    for _ in range(rounds):
        weight = np.stack([count * (1 - belief), count * belief])
        # Joint shares of each pair of voters and votes, per class.
        indicator = np.stack([1 - votes, votes])
        joint = np.einsum("cn,anj,bnk->cjkab", weight, indicator, indicator) + 0.25
        total = joint.sum(axis=(3, 4), keepdims=True)
        share = joint / total
        own = share.sum(axis=4, keepdims=True) * share.sum(axis=3, keepdims=True)
        tie = (total[..., 0, 0] * (share * np.log(share / own)).sum(axis=(3, 4))).sum(axis=0)
        # A spanning tree over the strongest ties gives each voter one parent.
        parent, inside = {0: None}, [0]
        while len(inside) < voters:
            outside = [v for v in range(voters) if v not in parent]
            best = np.unravel_index(np.argmax(tie[np.ix_(inside, outside)]), (len(inside), len(outside)))
            parent[outside[best[1]]] = inside[best[0]]
            inside.append(outside[best[1]])
        log_odds = np.log(weight[1].sum() + 1) - np.log(weight[0].sum() + 1)
        odds = np.full(len(votes), log_odds)
        for voter, above in parent.items():
            if above is None:
                table = share[:, voter, voter, [0, 1], [0, 1]]
                chance = (table / table.sum(axis=1, keepdims=True))[:, votes[:, voter]]
            else:
                table = share[:, above, voter] / share[:, above, voter].sum(axis=2, keepdims=True)
                chance = table[:, votes[:, above], votes[:, voter]]
            odds += np.log(chance[1]) - np.log(chance[0])
        new = np.where(labelled, np.nan_to_num(known), 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        if np.abs(new - belief).max() < 1e-4:
            break
        belief = new
    return belief


@dataclass(frozen=True)
class ToxicityModel:
    """A word vocabulary and a logistic regression; without training rows both are missing."""

    vocabulary: CountVectorizerModel | None = None
    classifier: LogisticRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", into: str = "score") -> DataFrame:
        """``docs`` with the probability of toxicity in column ``into``; 0 if nothing was learned."""
        if self.classifier is None or self.vocabulary is None:
            return docs.withColumn(into, F.lit(0.0))
        held = docs.select(F.struct("*").alias("_row"), words(F.col(text_col)).alias("_words"))
        scored = self.classifier.transform(self.vocabulary.transform(held))
        kept = [F.col("_row")[c].alias(c) for c in docs.columns if c != into]
        return scored.select(*kept, vector_to_array("_chance")[1].alias(into))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_docs: int = 40_000, mined_words: int = 200,
) -> ToxicityModel:
    """Learn from about ``sample_docs`` documents that ``labels`` know, and as many others.

    Besides the fixed lexicons, the ``mined_words`` words that most mark the known toxic
    documents of the sample form further lexicons. Null texts, ids and labels are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    drawn = draw_labelled(rows, labels, id_col, F.col(label_col).cast("int"), sample_docs)
    sample = drawn.withColumn("words", words(F.col("text"))).persist()
    try:
        return _fit(sample, mined_words)
    finally:
        sample.unpersist()


def _mine(sample: DataFrame, size: int) -> list[str]:
    counts = (
        sample.where("label is not null").select("label", F.explode("words").alias("word"))
        .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    )
    lift = F.col("toxic") / (F.col("all") + 2.0)
    return [r["word"] for r in counts.where("toxic >= 4").orderBy(lift.desc(), "word").limit(size).collect() if r["toxic"] > 0.5 * r["all"]]


def _telling_words(soft: DataFrame, size: int) -> list[str]:
    """The ``size`` words whose documents differ most in belief from all documents, in standard errors; in 3 documents at least."""
    rows, mean, spread = soft.agg(F.count("*"), F.avg("belief"), F.stddev_pop("belief")).first()
    if not rows or not spread:
        return []
    counts = soft.select("belief", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("all"), F.sum("belief").alias("toxic"))
    shift = F.abs(F.col("toxic") - F.col("all") * mean) / F.sqrt("all")
    return [r["word"] for r in counts.where("all >= 3").orderBy(F.desc(F.round(shift, 9)), "word").limit(size).collect()]


def _fit(sample: DataFrame, mined_words: int) -> ToxicityModel:
    mined = _mine(sample, mined_words)
    lists = [v.split() for v in LEXICONS.values()] + [mined[i::8] for i in range(8) if mined[i::8]]
    voters = [F.arrays_overlap("words", F.array(*[F.lit(w) for w in v])) for v in lists]
    voters += [F.col("text").rlike(p) for p in PATTERNS.values()]
    voted = sample.select("words", "label", F.array(*[v.cast("int") for v in voters]).alias("votes")).persist()
    try:
        return _fit_votes(voted)
    finally:
        voted.unpersist()


def _fit_votes(voted: DataFrame) -> ToxicityModel:
    groups = voted.groupBy("votes", "label").count().collect()  # no more than the sample
    if not groups:
        return ToxicityModel()
    votes = np.array([g["votes"] for g in groups])
    known = np.array([np.nan if g["label"] is None else g["label"] for g in groups], float)
    belief = fit_label_model(votes, np.array([g["count"] for g in groups], float), known)
    spark = voted.sparkSession
    table = spark.createDataFrame(
        [(g["votes"], -1 if g["label"] is None else g["label"], float(b)) for g, b in zip(groups, belief)],
        "votes array<int>, known int, belief double",
    )
    soft = voted.withColumn("known", F.coalesce("label", F.lit(-1))).join(F.broadcast(table), ["votes", "known"])  # no larger than the sample
    soft = soft.select("words", "belief")
    telling = _telling_words(soft, 20_000)
    if not telling:
        return ToxicityModel()
    counted = CountVectorizerModel.from_vocabulary(telling, inputCol="words", outputCol="_counts").setBinary(True)
    each = F.explode(F.array(
        F.struct(F.lit(1.0).alias("target"), F.col("belief").alias("weight")),
        F.struct(F.lit(0.0).alias("target"), (1 - F.col("belief")).alias("weight")),
    ))
    training = counted.transform(soft).select("_counts", each.alias("e")).select("_counts", "e.*").where("weight > 0.001").persist()
    regression = LogisticRegression(
        featuresCol="_counts", labelCol="target", weightCol="weight", probabilityCol="_chance", rawPredictionCol="_raw",
        predictionCol="_class", regParam=0.0002, elasticNetParam=1.0, standardization=False, maxIter=60,
    )
    model = regression.fit(training)
    training.unpersist()
    if model.numClasses < 2:
        return ToxicityModel()
    return ToxicityModel(counted.setInputCol("_words"), model)
