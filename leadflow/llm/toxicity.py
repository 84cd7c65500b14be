"""Toxic passages as maximum-scoring segments of word log-odds.

Training counts how many toxic and clean texts hold each word and each
beginning of a word (three to seven letters).  A word's toxic share starts
from the share of its beginning, which starts from that of a shorter one and
at last from that of all texts: each is the Dirichlet prior of the next, so
unseen endings of a toxic stem count as toxic.  A word scores its log-odds
against the average text less their standard deviation; every word that
scores nothing costs a small charge, set so that clean text loses on average.

One linear scan finds all maximal segments of positive score.  For random
clean text the best segment follows an extreme-value distribution with decay
rate ``decay``, which turns segment scores into a p-value for the document
and that into a probability.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import free_name, text_or_empty

WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 4, 5, 6, 7)
CACHED_WORDS = 100_000
COUNTED_UNITS = 200_000  # words and stems that a task counts before it passes the counts on


@dataclass
class Lexicon:
    """Scores above 0 of words and stems, and 0 for those cleared although a shorter stem of theirs has one."""

    prior: float
    charge: float = 0.03
    decay: float = 1.0
    starts: float = 1.0
    scores: dict[str, float] = field(default_factory=dict)


def word_score(scores: dict[str, float], word: str) -> float:
    """The score of a word, or else of its longest beginning on record."""
    found = scores.get(word)
    for n in reversed(STEMS):
        if found is not None:
            break
        found = scores.get(f"{word[:n]}*") if len(word) >= n else None
    return found or 0.0


def unit_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts holding each word and stem, toxic and clean; a unit has a row for each time the counts are passed on.

    Every text holds the empty unit, which so counts the texts.
    """
    counts = (Counter(), Counter())

    def passed_on() -> pd.DataFrame:
        units = list(counts[0].keys() | counts[1].keys())
        rows = pd.DataFrame({"unit": units, "clean": [counts[0][u] for u in units], "toxic": [counts[1][u] for u in units]})
        for count in counts:
            count.clear()
        return rows

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORD.findall(text.lower()))
            stems = {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}
            counts[int(toxic)].update({""} | words | stems)
            if len(counts[0]) + len(counts[1]) >= COUNTED_UNITS:
                yield passed_on()
    if counts[0] or counts[1]:
        yield passed_on()


def train(labelled: DataFrame, max_texts: int = 20_000, prior_texts: float = 20.0, caution: float = 1.0,
          least: float = 1.4, most: float = 5.0) -> Lexicon:
    """Fit a lexicon on rows of ``text`` and ``toxic`` (0 or 1).

    Of more than ``max_texts`` rows a sample of about that many, chosen by a
    hash of the text, is used, which bounds what is brought to the driver.
    Equal texts with equal labels count once; rows without a label are left out.
    With no toxic or no clean text nothing is toxic.  ``caution`` is the
    number of standard deviations taken off a score; what is then below
    ``least`` counts as nothing, since chance gives many words a small score,
    and what is above ``most`` as that, so one word cannot outweigh a text.
    """
    rows = (labelled.select(text_or_empty("text").alias("text"), F.col("toxic").cast("int").alias("toxic"))
            .where("toxic in (0, 1)"))
    share = min(1.0, max_texts / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates()
    counted = (sample.mapInPandas(unit_counts, "unit string, clean long, toxic long").groupBy("unit")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    # A unit that few texts hold says no more than its stem does.
    units = counted.where("toxic + clean >= 3 or unit = ''").toPandas()
    clean_texts, toxic_texts = map(int, units.loc[units["unit"] == "", ["clean", "toxic"]].sum())
    if not (clean_texts and toxic_texts):
        return Lexicon(0.5 / (1 + clean_texts + toxic_texts))
    base = toxic_texts / (clean_texts + toxic_texts)
    units = units[units["unit"] != ""]
    units = units.assign(order=units["unit"].str.len() + 100 * ~units["unit"].str.endswith("*")).sort_values("order")

    shares, scores, clean_hits, clean_words = {}, {}, Counter(), 0
    for unit, clean, toxic in zip(units["unit"], units["clean"], units["toxic"]):
        whole = unit[-1] != "*"
        prior = base
        for n in reversed(STEMS):
            if len(unit) - (not whole) > n - whole and (known := shares.get(f"{unit[:n]}*")) is not None:
                prior = known
                break
        t, c = toxic + prior_texts * prior, clean + prior_texts * (1 - prior)
        if not whole:
            shares[unit] = t / (t + c)
        # The deviation comes from what was counted, not from what a stem lends.
        deviation = math.sqrt(1 / (toxic + prior_texts * base) + 1 / (clean + prior_texts * (1 - base)))
        score = math.log(t / c) - math.log(base / (1 - base)) - caution * deviation
        score = min(score, most) if score >= least else 0.0
        if score > 0 or word_score(scores, unit.rstrip("*")) > 0:
            scores[unit] = score
        if whole:
            clean_words += clean
            if score > 0:
                # Half a text more than was seen: new clean texts will hold some of these words.
                clean_hits[round(score, 1)] += clean + 0.5
    loss = sum(score * n for score, n in clean_hits.items()) / max(1, clean_words)
    lexicon = Lexicon(base, max(Lexicon.charge, 2 * loss), scores=scores)
    lexicon.decay = decay_rate(clean_hits, clean_words, lexicon.charge)
    # A segment begins with a scoring word: the chance of that, weighted by what it adds.
    misses = 1 - sum(clean_hits.values()) / max(1, clean_words)
    lexicon.starts = 1 - misses * math.exp(-lexicon.decay * lexicon.charge)
    return lexicon


def decay_rate(hits: Counter, total: int, charge: float) -> float:
    """The positive solution of E[exp(decay * score)] = 1 for words of clean texts.

    A lexicon without any hit gets one, so that the rate is finite.
    """
    hits = hits or Counter({1.0: 1})
    share = sum(hits.values()) / (total + 1)
    mean = lambda rate: ((1 - share) * math.exp(-rate * charge)
                         + sum(n * math.exp(min(600.0, rate * s)) for s, n in hits.items()) / (total + 1))
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def segments(hits: list[tuple[int, float]], charge: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score) in one linear pass.

    ``hits`` are the words with a positive score in order; every word between
    them costs ``charge``.
    """
    # First, last, total before, total after, and the nearest earlier segment with a lower total before.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, -1
    for place, score in hits:
        total -= charge * (place - at - 1)
        first, before, after = place, total, total + score
        total, at = after, place
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            first, _, before, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((first, place, before, after, j))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def new_evidence(tokens: list[str], hits: list[tuple[int, float]], found: list[tuple[int, int, float]], charge: float) -> list[float]:
    """Scores of the segments ``found`` in which each word counts once in the text, since a repeated word is no new evidence.

    The best segment comes first, so a word counts where it stands among others of its kind.
    """
    places = [i for i, _ in hits]
    seen: set[str] = set()
    scores = []
    for first, last, _ in sorted(found, key=lambda segment: -segment[2]):
        new = []
        for place, score in hits[bisect_left(places, first):bisect_right(places, last)]:
            if tokens[place] not in seen:
                seen.add(tokens[place])
                new.append((place, score))
        scores += [score for _, _, score in segments(new, charge)]
    return scores


def probability(scores: list[float], chances: float, decay: float, prior: float) -> float:
    """Probability that a text is toxic, from the scores of its segments.

    ``chances`` is the number of segments that could begin in a clean text of
    this length.  The p-value is that of the sum of all segments above chance
    level; it becomes odds by its largest Bayes factor.
    """
    above = [x for s in scores if (x := decay * s - math.log(chances)) > 0]
    log_p = 0.0
    if above:
        r, total = len(above), sum(above)
        log_p = min(0.0, -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r))
    log_factor = 1 + log_p + math.log(-log_p) if log_p < -1 else 0.0
    odds = math.log(prior / (1 - prior)) - log_factor
    return 1 / (1 + math.exp(-min(odds, 700.0)))


def score_texts(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``passages``, replacing columns of these names.

    A passage gives its first and last word's number, from 0, and its score;
    only those above chance level are listed.  Null and empty texts get the
    lowest score and no passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(lexicon))

    @F.pandas_udf("score double, passages array<struct<first_word: int, last_word: int, score: double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores, prior, charge, decay, starts = (shared.value[k] for k in ("scores", "prior", "charge", "decay", "starts"))
        known: dict[str, float] = {}
        for batch in batches:
            results, passages = [], []
            for text in batch:
                tokens = WORD.findall((text or "").lower())
                if len(known) > CACHED_WORDS:
                    known.clear()
                known.update((w, word_score(scores, w)) for w in set(tokens).difference(known))
                hits = [(i, known[w]) for i, w in enumerate(tokens) if known[w]]
                found = segments(hits, charge)
                chances = max(1.0, starts * len(tokens))
                results.append(probability(new_evidence(tokens, hits, found, charge), chances, decay, prior))
                passages.append([{"first_word": a, "last_word": b, "score": s} for a, b, s in found
                                 if decay * s > math.log(chances)])
            yield pd.DataFrame({"score": results, "passages": passages})

    name = free_name(docs, "judged")
    judged = docs.withColumn(name, judge(F.col(text_col)))
    kept = [F.col(c) for c in docs.columns if c not in ("score", "passages")]
    return judged.select(*kept, F.col(f"{name}.score").alias("score"), F.col(f"{name}.passages").alias("passages"))
