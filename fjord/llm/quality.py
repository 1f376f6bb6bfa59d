"""A quality filter trained without a fully labelled corpus.

Several overlapping heuristics vote on each document, and reviewers' labels, where there are
any, count as one more voter. Expectation-maximisation over all documents' votes estimates how
reliable each voter is and so the probability that a document should be rejected. These
probabilities train a linear scorer on hashed words, which also finds what no heuristic knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjord.llm.scratch import Scratch

# Common English insults.
INSULTS = frozenset("""
    bastard clown crap disgusting dumb dumbass fool freak garbage idiot idiotic imbecile jerk loser
    moron moronic pathetic retard scum scumbag stupid trash ugly vermin worthless""".split())
FEATURES = 1 << 18
# Documents that train the scorer. More of them add little once each language has its share.
SAMPLE = 20_000
# Unreviewed documents that a heuristic flags train it too, at most so many for each reviewed one:
# they are all bad examples and would outnumber the sound ones where reviews are few.
FLAGGED = 1 / 2
# With fewer sound documents than this among the reviewed ones, those without any vote stand in for them.
SOUND = 500
# Documents are drawn by a hash in this range.
DRAWS = 1_000_000
HEURISTICS = ("repeats", "signs", "separators", "insults")
# Besides the heuristics, reviewers vote on quality and on abuse.
REVIEWS = 2
# Votes cannot tell a reviewer's slip from a fault that only reviewers see. They are trusted:
# at most this share of sound documents is marked as bad.
SLIPS = 0.001
KEEP, REJECT, ABSTAIN = 0, 1, 2
RUN_OF_SIGNS = re.compile(r"[^\w\s.,;:'\"()-]{2,}|[^\w\s.,;:'\"()-](?=\s|$)")
LETTERS = re.compile(r"\w")
WORDS = re.compile(r"\w+")
# Below this, one in 100,000 features without any relation to the label passes the G-test.
CHANCE = 20


def inspect(text: str | None) -> tuple[tuple[float, float, float, int], set[str]]:
    """What the heuristics find in a text, and its distinct words.

    The findings are the shares of repeated words, odd signs and bare separators among all
    words, and the number of distinct insults.
    """
    text = (text or "").lower()
    parts, distinct = text.split(), set(WORDS.findall(text))
    n = len(parts) + 10  # so that one odd sign in a short text is no finding
    repeats = sum(map(str.__eq__, parts, parts[1:])) / n
    signs = len(RUN_OF_SIGNS.findall(text)) / n
    bare = {p for p in set(parts) if not LETTERS.search(p)}
    separators = sum(map(bare.__contains__, parts)) / n if bare else 0.0
    return (repeats, signs, separators, len(INSULTS & distinct)), distinct


def votes(found: tuple[float, float, float, int]) -> int:
    """The heuristics' votes as digits to base 3; the reviewers' vote is added later."""
    fired = (found[0] > 0.1, found[1] > 0.1, found[2] > 0.1, found[3] > 0)
    return sum(3**i for i, vote in enumerate(fired) if vote)


def features(found: tuple[float, float, float, int], distinct: set[str], known: dict[str, int]) -> list[int]:
    """Hashed words, word beginnings and levels of the heuristics."""
    names = distinct | {f"{w[:4]}-" for w in distinct}
    names.update(f"{name} {level}" for name, share in zip(HEURISTICS, found, strict=False)
                 for level in (0.02, 0.05, 0.1, 0.3) if share > level)
    out = []
    for name in names:
        index = known.get(name)
        if index is None:
            if len(known) > 300_000:
                known.clear()
            index = known[name] = crc32(name.encode()) % FEATURES
        out.append(index)
    return out


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, turns: int = 200) -> np.ndarray:
    """Probability that documents with each pattern of votes should go, by expectation-maximisation.

    patterns: a row of KEEP, REJECT or ABSTAIN votes per pattern, heuristics first; counts:
    documents with it. Documents are sound or bad in one of several ways: one for each
    heuristic, and one that only reviewers see. Given the way, voters are independent; how
    often each votes REJECT in each way is estimated, starting from what their votes suggest.
    """
    fires = patterns == REJECT
    guess = np.full((len(patterns), patterns.shape[1] - REVIEWS + 2), 0.01)
    guess[:, 1:-1] += fires[:, :-REVIEWS]
    guess[:, -1] += fires.any(axis=1) & ~fires[:, :-REVIEWS].any(axis=1)
    guess[:, 0] += ~fires.any(axis=1)
    for _ in range(turns):
        guess /= guess.sum(axis=1, keepdims=True)
        weight = counts[:, None] * guess
        odds = np.log(weight.sum(axis=0) + 0.01) * np.ones((len(patterns), 1))
        for voter in range(patterns.shape[1]):
            spoke = (patterns[:, voter] != ABSTAIN)[:, None]
            rate = ((weight * fires[:, [voter]]).sum(axis=0) + 0.01) / ((weight * spoke).sum(axis=0) + 0.02)
            if voter >= patterns.shape[1] - REVIEWS:
                rate[0] = min(rate[0], SLIPS)
            odds += spoke * np.where(fires[:, [voter]], np.log(rate), np.log(1 - rate))
        guess = np.exp(odds - odds.max(axis=1, keepdims=True))
    return 1 - guess[:, 0] / guess.sum(axis=1)


def telling(examples: DataFrame) -> np.ndarray:
    """Whether each feature's presence depends on the label by more than chance (a G-test).

    Spark counts the features of all examples; only one row for each feature comes to the driver.
    The intercept's place counts the examples themselves, and it is always among the telling ones.
    """
    present = F.explode(F.concat("features", F.array(F.lit(FEATURES)))).alias("feature")
    counts = examples.select(present, "label").groupBy("feature").agg(F.count("*").alias("seen"), F.sum("label").alias("bad")).toArrow()
    seen, bad = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for name, column in (("seen", seen), ("bad", bad)):
        column[counts["feature"].to_numpy()] = counts[name].to_numpy()
    base = bad[FEATURES] / max(1, seen[FEATURES])
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (np.where(bad > 0, bad * np.log(bad / (seen * base)), 0)
                + np.where(seen - bad > 1e-6, (seen - bad) * np.log((seen - bad) / (seen * (1 - base))), 0))
    use = 2 * gain > CHANCE
    use[FEATURES] = True
    return use


def only_telling(examples: DataFrame) -> pa.Table:
    """The examples with their telling features, the intercept's last.

    Leaving out chance words keeps long texts from adding up their noise, and most of the sample off the driver.
    """
    use = telling(examples)

    @F.pandas_udf("array<int>")
    def select(features: pd.Series) -> pd.Series:
        return features.map(lambda f: np.append(f[use[f]], np.int32(FEATURES)))

    return examples.select(select("features").alias("features"), "label").toArrow()


def fit_scorer(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 30, rate: float = 1.0,
               penalty: float = 3e-4, seed: int = 0) -> np.ndarray:
    """Logistic regression on each row's features; the last weight is the intercept.

    Adaptive steps on small batches, with an L1 penalty; the result is the mean of the later epochs.
    """
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-3)
    if not rows:
        return weights.astype(np.float32)
    order = np.random.default_rng(seed)
    total = np.zeros_like(weights)
    for epoch in range(epochs):
        shuffled = order.permutation(len(rows))
        for start in range(0, len(rows), 64):
            batch = shuffled[start:start + 64]
            used = np.concatenate([rows[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            error = 1 / (1 + np.exp(-np.bincount(owner, weights[used]))) - labels[batch]
            touched, place = np.unique(used, return_inverse=True)
            slope = np.bincount(place, error[owner]) / len(batch)
            squares[touched] += slope**2
            step = rate / np.sqrt(squares[touched])
            moved = weights[touched] - step * slope
            weights[touched] = np.sign(moved) * np.maximum(0, np.abs(moved) - step * penalty * (touched < FEATURES))
        if 2 * epoch >= epochs:
            total += weights
    return (total / (epochs - (epochs + 1) // 2)).astype(np.float32)


@dataclass
class Scorer:
    """A fitted filter; 1 MB, whatever the corpus."""

    weights: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add reject_score (0 to 1; above 0.5 the document should go). A text without words gets 0."""
        weights = self.weights

        @F.pandas_udf("double")
        def rate(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, int] = {}
            for batch in texts:
                margins = np.full(len(batch), -np.inf)
                for i, text in enumerate(batch):
                    found, distinct = inspect(text)
                    if distinct or any(found):
                        margins[i] = weights[features(found, distinct, known)].sum() + weights[-1]
                yield pd.Series(1 / (1 + np.exp(-margins.clip(-30, 30))) * (margins > -np.inf))

        return docs.withColumn("reject_score", rate(F.col(text_col)))


def train(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
          sample: int = SAMPLE) -> Scorer:
    """Fit the filter to a corpus.

    labels: id, quality (0: bad) and toxic (1: yes), for any part of the documents; of several
    rows for one id the worst counts. All documents vote; about `sample` of them at most train
    the scorer. These are reviewed ones first, however small their part of the corpus, and
    flagged ones in proportion. Where reviews name too few sound documents, the sample is
    filled from all documents.
    """
    scratch = Scratch(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], f"{id_col} {kind}, quality int, toxic int")
    worst = [F.max(F.when(bad, REJECT).otherwise(KEEP)) for bad in (F.col("quality") == 0, F.col("toxic") == 1)]
    reviewed = labels.groupBy(F.col(id_col).alias("id")).agg(worst[0].alias("rubbish"), worst[1].alias("abuse"))
    reviewed = scratch.table(reviewed.join(texts.select("id"), "id", "left_semi"), "reviewed")
    known, sound = reviewed.agg(F.count("*"), F.count_if((F.col("rubbish") == KEEP) & (F.col("abuse") == KEEP))).first()
    enough = sound >= SOUND
    room = sample / (1 + FLAGGED) if enough else sample / 4
    others = sample if enough else sample - min(known, room)
    share = int(min(1.0, others / max(1, texts.count() - known)) * DRAWS)
    picked = (reviewed.filter(F.pmod(F.xxhash64("id"), F.lit(DRAWS)) < int(min(1.0, room / max(1, known)) * DRAWS))
              .select("id", F.lit(True).alias("picked")))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = {}
        for batch in batches:
            cast, used = [], []
            for text, draw, own in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                found, distinct = inspect(text)
                cast.append(votes(found))
                # Where there are enough reviews, an unreviewed document that no one voted on says nothing.
                wanted = own or (draw < share and (cast[-1] > 0 or not enough))
                used.append(features(found, distinct, seen) if wanted else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(cast, pa.int32()),
                 pa.array(used, pa.list_(pa.int32()))], names=["id", "draw", "picked", "votes", "features"])

    # The picked ids are no more than the sample, so no text is shuffled.
    voted = (texts.join(F.broadcast(picked), "id", "left")
             .select("id", "text", F.pmod(F.xxhash64("id", "text"), F.lit(DRAWS)).alias("draw"),
                     F.coalesce("picked", F.lit(False)).alias("picked"))
             .mapInArrow(vote, f"id {kind}, draw long, picked boolean, votes int, features array<int>")
             .join(reviewed, "id", "left"))
    marks = [F.coalesce(m, F.lit(ABSTAIN)) for m in ("rubbish", "abuse")]
    first = 3 ** len(HEURISTICS)
    voted = scratch.table(voted.select(
        "draw", "picked", (F.col("votes") + marks[0] * first + marks[1] * 3 * first).alias("votes"),
        F.when(F.col("picked") | F.col("rubbish").isNull(), F.col("features")).alias("features")), "votes")

    tally = voted.groupBy("votes", "picked").agg(F.count("*").alias("n"), F.count("features").alias("used")).toPandas()
    counts = tally.groupby("votes")["n"].sum()  # at most 3 ** 6 rows
    codes = counts.index.to_numpy(np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(HEURISTICS) + REVIEWS) % 3
    reject = dict(zip(codes.tolist(), estimate_reliability(patterns, counts.to_numpy(float)).tolist(), strict=True))
    if enough:
        own, flagged = (tally["used"][tally["picked"] == side].sum() for side in (True, False))
        share = int(share * min(1.0, FLAGGED * own / max(1, flagged)))
    rates = docs.sparkSession.createDataFrame(list(reject.items()), "votes int, label double")
    examples = only_telling(voted.filter(F.col("features").isNotNull() & (F.col("picked") | (F.col("draw") < share)))
                            .join(F.broadcast(rates), "votes").select("features", "label"))
    scratch.drop("votes", "reviewed")
    return Scorer(fit_scorer([np.asarray(f.values) for f in examples["features"]], examples["label"].to_numpy()))
