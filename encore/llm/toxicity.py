"""Toxic texts by a weighted grammar of clauses.

Five small finite-state transducers follow the words of a clause: whom it
speaks to or of, whether it insults, whether it announces harm, whether that is
negated, and whether it is reported speech. Composed into one automaton, they
weigh a clause once it is complete. Insulting words, and stems that insult in
many forms, are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.sources.tables import read_table

#: Labelled texts that a model is fitted on; the choice depends on nothing but their ids.
TRAINING_TEXTS = 16_000
#: A learned word stands in at least so many toxic training texts, and in such a share of them.
LEAST_TEXTS, LEAST_SHARE = 5, 0.02
#: It is so much likelier in toxic texts than in others (natural logarithm).
LEAST_WEIGHT = 2.5
#: Stems are learned only where so many different words with the stem are likelier in toxic texts by
#: ``STEM_WEIGHT`` themselves, so that one insult doesn't condemn all words that begin like it.
ENDINGS, STEM_WEIGHT = 10, 1.5
STEMS = (4, 5, 6)

OTHER, SUBJECT, OBJECT, NEGATION, REPORT, INTENT, HARM, INSULT, END = range(9)
#: The words of English, Spanish, German and French that give a clause its sense.
WORD_KINDS = {
    SUBJECT: "he she they his their these those él ella ellos ellas esos sie seine il elle ils elles ces",
    OBJECT: "you your yours yourself u ur him her them you're tú te ti tu usted ustedes eres du dich dir dein deine ihr euch ihn ihm bist "
            "toi tes vous votre vos lui leur",
    NEGATION: "not no never none nobody neither nor without isn't aren't wasn't don't doesn't didn't won't can't "
              "nunca jamás ni sin tampoco nicht kein keine keinen nie niemals ohne ne pas jamais sans aucun",
    REPORT: "said says saying told called calls wrote writes claimed quoted according allegedly reportedly "
            "dijo dice dijeron llamó escribió según sagte sagt nannte schrieb behauptete laut dit disait appelé écrit selon",
    INTENT: "will gonna shall i'll we'll must should going voy vamos debería werde werden sollte vais allons devrais",
    HARM: "kill hurt beat destroy murder stab shoot burn hang rape attack punish matar golpear destruir quemar apuñalar matarte "
          "töten umbringen schlagen verbrennen erschießen vernichten tuer frapper brûler détruire poignarder",
}
TOKENS = re.compile(r"[^\W\d_]+(?:'[a-z]+)?|[.!?;\n]")


def _threat(state: int, kind: int) -> int:
    """Harm is announced (5) within four words after an intention, unless a negation comes between."""
    if state == 5 or kind == HARM and state:
        return 5
    return 4 if kind == INTENT else 0 if kind == NEGATION else max(state - 1, 0)


#: Each transducer's next state by its state and the kind of the word. All begin anew with a clause.
TRANSDUCERS = (
    lambda s, kind: max(s, {SUBJECT: 1, OBJECT: 2}.get(kind, 0)),  # target: spoken of, spoken to
    lambda s, kind: 3 if kind == NEGATION else max(s - 1, 0),  # negation: reaches three words
    lambda s, kind: 1 if kind == REPORT else s,  # report
    _threat,
    lambda s, kind: 1 if kind == INSULT else s,  # insult
)
#: A clause counts for more if it has a target, and for less if it is reported; so does a negated insult.
TARGETED, REPORTED, NEGATED = 1.5, 0.4, 0.2
#: What announced harm to someone counts for, before that; a learned insult has its weight.
THREAT = 10.0


def _composed() -> tuple[list[list[int]], list[tuple[int, ...]]]:
    """The automaton of all transducers at once: next states by kind, and each state's parts."""
    states, table = {(0,) * len(TRANSDUCERS): 0}, []
    order = list(states)
    for state in order:
        row = []
        for kind in range(END):
            new = tuple(t(s, kind) for t, s in zip(TRANSDUCERS, state))
            if new not in states:
                states[new] = len(states)
                order.append(new)
            row.append(states[new])
        table.append(row)
    return table, order


NEXT, PARTS = _composed()
#: Whether an insult counts as negated in a state, what a complete clause's insults count for, and its threat.
IN_NEGATION = [negation > 0 for _, negation, _, _, _ in PARTS]
FACTOR = [(TARGETED if target else 1.0) * (REPORTED if report else 1.0) for target, _, report, _, _ in PARTS]
THREATENS = [THREAT * (threat == 5 and target == 2) for target, _, _, threat, _ in PARTS]
#: Steepness and offset of the probability before learning; labelled texts move them as far as they say.
PRIOR = np.array([3.0, -4.5])
PRIOR_WEIGHT = 20.0


@dataclass
class Grammar:
    """Learned weights of insults (stems end in ``*``), and how a text's clauses become a probability."""

    lexicon: dict[str, float]
    slope: float = float(PRIOR[0])
    bias: float = float(PRIOR[1])

    def __post_init__(self) -> None:
        self._kinds = {w: kind for kind, words in WORD_KINDS.items() for w in words.split()}
        self._kinds |= dict.fromkeys(".!?;\n", END)
        self._seen: dict[str, tuple[int, float]] = {}

    def _look_up(self, word: str) -> tuple[int, float]:
        """The word's kind and its weight as an insult; a word with a kind of its own keeps it."""
        weight = max([self.lexicon.get(word, 0.0), *(self.lexicon.get(word[:k] + "*", 0.0) for k in STEMS if len(word) >= k)])
        if len(self._seen) > 1_000_000:
            self._seen.clear()
        self._seen[word] = found = self._kinds.get(word, INSULT if weight > 0 else OTHER), weight
        return found

    def weight(self, text: str | None) -> float:
        """The summed weights of a text's complete clauses."""
        seen = self._seen
        tokens = [seen.get(w) or self._look_up(w) for w in TOKENS.findall((text or "").lower())]
        if not any(weight or kind == HARM for kind, weight in tokens):
            return 0.0
        total = state = 0
        insults = 0.0
        for kind, weight in [*tokens, (END, 0.0)]:
            if kind == END:
                if insults or THREATENS[state]:
                    total += (insults + THREATENS[state]) * FACTOR[state]
                state, insults = 0, 0.0
                continue
            state = NEXT[state][kind]
            if weight:
                insults += weight * NEGATED if IN_NEGATION[state] else weight
        return total

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Probability of being toxic by the weights of texts."""
        return 1 / (1 + np.exp(-np.clip(np.log1p(weights) * self.slope + self.bias, -30, 30)))

    def fit(self, weights: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method, drawn to the prior; more weight never lowers a score."""
        x = np.column_stack([np.log1p(weights), np.ones(len(weights))])
        w = PRIOR.copy()
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - toxic) + PRIOR_WEIGHT * (w - PRIOR)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + PRIOR_WEIGHT * np.eye(2), slope)
            w -= np.clip(step, -1, 1)
            if abs(step).max() < 1e-6:
                break
        self.slope, self.bias = max(float(w[0]), 0.1), float(w[1])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts hold each word and stem."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w for w in TOKENS.findall(text.lower()) if len(w) > 2}
            counts[toxic].update(words | {w[:k] + "*" for w in words for k in STEMS if len(w) >= k})
        for toxic, found in enumerate(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()),
                 pa.array(list(found.values()), pa.int64())], names=["term", "toxic", "n"])


def learn(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Fit a grammar on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``TRAINING_TEXTS`` labelled texts are used. Null ids, texts and
    labels are left out, and equal texts count once. Without any usable rows
    the grammar knows no insults, only threats.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_TEXTS))
    texts = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))
    texts = stored(texts.drop("key"), "toxicity-training")
    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    terms = texts.mapInArrow(_term_counts, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (sizes.get(0, 0) + 1))
    terms = stored(terms.where("bad > 0").select("term", "bad", weight.alias("weight")).where(F.col("weight") >= STEM_WEIGHT), "toxic-terms")
    stem = F.col("term").endswith("*")
    forms = (terms.where(~stem).select(F.explode(F.array(*(F.when(F.length("term") >= k, F.substring("term", 1, k)) for k in STEMS))).alias("stem"))
             .groupBy(F.concat("stem", F.lit("*")).alias("term")).agg(F.count("*").alias("forms")))
    # few terms stand in so large a share of a bounded number of texts
    frequent = terms.where(F.col("bad") >= max(LEAST_TEXTS, LEAST_SHARE * sizes.get(1, 0)))
    lexicon = (frequent.join(forms.where(F.col("forms") >= ENDINGS), "term", "left")
               .where(F.when(stem, F.col("forms").isNotNull()).otherwise(F.col("weight") >= LEAST_WEIGHT)).collect())
    grammar = Grammar({r["term"]: r["weight"] for r in lexicon})

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grammar.weight(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.float64())], names=["toxic", "weight"])

    rows = texts.mapInArrow(weights, "toxic int, weight double").collect()
    grammar.fit(np.array([r["weight"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return grammar


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The probability, from 0 to 1, that a text is toxic; a null text is an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(grammar.scores(np.array([grammar.weight(t) for t in texts], float)))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, having learned from the labels of those not held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    grammar = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
