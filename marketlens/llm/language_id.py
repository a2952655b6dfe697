"""Language identification with character language models.

One interpolated Kneser-Ney model of character runs is trained per language.
A text gets the language whose model predicts its letters best, measured as
cross-entropy per character. Models live in sorted arrays of run hashes shared
by all languages, so one search serves every model, and numpy scores whole
batches at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.token_encoding import small_batches

UNDECIDED = "und"
ORDER = 3                     # characters per run, the predicted one included
SAMPLE_DOCS = 4_000           # labelled texts per language that a model is fitted on
DISCOUNT = 0.75
POOLED_TEXTS = 20             # calibration texts that the spread over all languages counts for
BATCH = 250_000               # characters scored at once
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> np.ndarray:
    """Lower-case code of every letter of the basic plane, 0 for everything else."""
    if "_marketlens_letters" not in sys.__dict__:
        table = np.zeros(1 << 16, np.uint16)
        for code in range(1 << 16):
            if chr(code).isalpha():
                low = chr(code).lower()
                table[code] = ord(low) if len(low) == 1 else code
        sys.__dict__["_marketlens_letters"] = table
    return sys.__dict__["_marketlens_letters"]


def character_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row and where each text starts.

    Each text begins with ``ORDER - 1`` blanks. Runs of other characters than
    letters become one blank. Letters beyond the basic plane share code 1.
    """
    raw = np.frombuffer(("\n" * (ORDER - 1)).join(["", *texts]).encode("utf-32-le", "replace"), "<u4")
    codes = np.where(raw < 1 << 16, _letters()[raw & 0xFFFF], 0)
    for place in np.flatnonzero(raw >= 1 << 16):
        codes[place] = chr(raw[place]).isalpha()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + ORDER - 1
    starts = np.concatenate([[0], np.cumsum(sizes)])
    blank = codes == 0
    keep = ~(blank & np.concatenate([[False], blank[:-1]]))
    for shift in range(ORDER - 1):
        keep[starts[:-1] + shift] = True
    return codes[keep].astype(np.uint64), np.concatenate([[0], np.cumsum(keep)])[starts]


def run_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters ending at each place from ``ORDER - 1`` on.

    Multiplying the packed codes by an odd number spreads them over 64 bits
    and keeps different runs apart.
    """
    key = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for back in range(order - 1, -1, -1):
        at = ORDER - 1 - back
        key = key << np.uint64(16) | codes[at:at + len(key)]
    return (key + np.uint64(order)) * _MIX


@dataclass
class LanguageModels:
    """For each order: sorted hashes, and per hash the values of all languages."""

    languages: list[str]
    runs: list[np.ndarray]          # runs[n]: hashes of runs of n + 1 characters
    log_prob: list[np.ndarray]      # their log probabilities, one column per language
    contexts: list[np.ndarray]      # contexts[n]: hashes of contexts of n + 1 characters
    log_weight: list[np.ndarray]    # log weight of the shorter run after them
    usual: np.ndarray               # mean cross-entropy of each language's texts
    excess: np.ndarray              # largest excess over it that is accepted
    spread: np.ndarray              # the same, times the root of the text's length

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each character after its context, per language."""
        out = np.zeros((max(0, len(codes) - ORDER + 1), len(self.languages)), np.float32)
        open_, order = np.arange(len(out)), ORDER
        hashes = {n: run_hashes(codes, n) for n in range(1, ORDER + 1)} if len(out) else {}
        before = {n: run_hashes(np.concatenate([[np.uint64(0)], codes[:-1]]), n)
                  for n in range(1, ORDER)} if len(out) else {}
        while order and len(open_):
            table, wanted = self.runs[order - 1], hashes[order][open_]
            at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
            hit = table[at] == wanted
            out[open_[hit]] += self.log_prob[order - 1][at[hit]]
            open_ = open_[~hit]
            order -= 1
            if order and len(open_):
                table, wanted = self.contexts[order - 1], before[order][open_]
                at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
                seen = table[at] == wanted
                out[open_[seen]] += self.log_weight[order - 1][at[seen]]
        out[open_] += np.float32(np.log(1e-6))  # letters no language has
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean surprise per character and language, and whether a text has letters."""
        entropy = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts), bool)
        for part in small_batches([len(t) for t in texts], BATCH):
            codes, starts = character_codes(texts[part])
            sums = np.zeros((part.stop - part.start, len(self.languages)))
            for a in range(0, len(codes), BATCH):  # one long text may exceed a batch
                b = min(len(codes), a + BATCH)
                first = max(0, a - ORDER + 1)
                scores = self.log_probabilities(codes[first:b])
                # The score at place i belongs to character first + ORDER - 1 + i.
                owner = np.searchsorted(starts, np.arange(first + ORDER - 1, b), "right") - 1
                padding = np.arange(first + ORDER - 1, b) - starts[owner] < ORDER - 1
                scores[padding] = 0
                cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                if len(cuts):
                    sums[owner[cuts]] += np.add.reduceat(scores, cuts, axis=0, dtype=np.float64)
            sizes = np.maximum(1, np.diff(starts) - ORDER + 1)
            entropy[part] = -sums / sizes[:, None]
            letters[part] = np.add.reduceat(codes > 0, starts[:-1]) > 0
        return entropy, letters


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for part in small_batches(texts.str.len().tolist(), BATCH):
                codes, starts = character_codes(texts.tolist()[part])
                key = np.zeros(len(codes) - ORDER + 1, np.uint64)
                for at in range(ORDER):
                    key = key << np.uint64(16) | codes[at:at + len(key)]
                inside = np.ones(len(codes), bool)
                for shift in range(ORDER - 1):
                    inside[starts[:-1] + shift] = False
                runs, counts = np.unique(key[inside[ORDER - 1:]], return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": runs.astype(np.int64), "n": counts})


def _smoothed(table: pd.DataFrame) -> tuple[list[pd.DataFrame], list[pd.Series]]:
    """Interpolated Kneser-Ney estimates of one language from counts of full runs."""
    full = table.set_index("run")["n"].astype(float)
    counts = [full]
    for order in range(ORDER - 1, 0, -1):  # number of different characters before a run
        shorter = counts[0].index.to_numpy() & ((1 << 16 * order) - 1)
        counts.insert(0, pd.Series(1.0, index=shorter).groupby(level=0).sum())
    probability, weights = [], []
    for order, count in enumerate(counts, 1):
        runs = count.index.to_numpy()
        context = runs >> 16 if order > 1 else np.zeros(len(runs), np.int64)
        groups = pd.DataFrame({"n": count.to_numpy(), "c": context}).groupby("c")["n"]
        total, kinds = groups.transform("sum").to_numpy(), groups.transform("size").to_numpy()
        weight = DISCOUNT * kinds / total
        if order == 1:
            lower = np.full(len(runs), 1 / (len(runs) + 1))
        else:
            lower = probability[-1].loc[runs & ((1 << 16 * (order - 1)) - 1)].to_numpy()
            weights.append(pd.Series(weight, index=context).groupby(level=0).first())
        probability.append(pd.Series((count.to_numpy() - DISCOUNT) / total + weight * lower,
                                     index=runs))
    return probability, weights


def _hashed(keys: np.ndarray, order: int) -> np.ndarray:
    return (keys.astype(np.uint64) + np.uint64(order)) * _MIX


def build_models(counts: pd.DataFrame) -> LanguageModels:
    """Models from columns lang, run (packed characters) and n."""
    languages = sorted(counts["lang"].unique())
    fitted = [_smoothed(counts[counts["lang"] == x]) for x in languages]
    runs, log_prob, contexts, log_weight = [], [], [], []
    for order in range(1, ORDER + 1):
        if order > 1:
            # Contexts that a language never met leave the shorter run its full weight.
            weight = pd.concat([w[order - 2] for _, w in fitted], axis=1).fillna(1.0)
            hashes = _hashed(weight.index.to_numpy(), order - 1)
            by_hash = np.argsort(hashes)
            contexts.append(hashes[by_hash])
            log_weight.append(np.log(weight.to_numpy()[by_hash]).astype(np.float32))
        table = pd.concat([p[order - 1] for p, _ in fitted], axis=1)
        keys = table.index.to_numpy()
        if order == 1:
            table = table.fillna(1e-6)
        else:
            shorter = previous.loc[keys & ((1 << 16 * (order - 1)) - 1)].to_numpy()
            backed = shorter * weight.reindex(keys >> 16).fillna(1.0).to_numpy()
            table = table.where(table.notna(), backed)
        previous = table
        hashes = _hashed(keys, order)
        by_hash = np.argsort(hashes)
        runs.append(hashes[by_hash])
        log_prob.append(np.log(table.to_numpy()[by_hash]).astype(np.float32))
    return LanguageModels(languages, runs, log_prob, contexts, log_weight,
                          np.zeros(len(languages)), np.full(len(languages), np.inf),
                          np.full(len(languages), np.inf))


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, slack: float = 2.0,
                  id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModels | None:
    """Fit one model per label on at most about ``sample_docs`` texts each.

    The sample is drawn by a hash of the id, so it does not depend on the
    order of rows. A fifth of it is kept from the fit and calibrates rejection
    by the excess of a text's cross-entropy over its language's mean. Short
    texts vary more, so the excess also counts times the root of the length. A
    text is rejected when both exceed ``slack`` times the largest value met in
    calibration: the mean of that of its language, weighed by its texts, and
    that of all languages, weighed as POOLED_TEXTS texts.
    Rows without text or label are left out. Without any labelled text there
    is no model (None).
    """
    rows = labelled.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                           F.col(lang_col).cast("string").alias("lang")
                           ).where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, sample_docs / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < share[F.col("lang")])
    held = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    counts = (sample.where(~held).select("lang", "text")
              .mapInPandas(_count_runs, "lang string, run long, n long")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    models = build_models(counts)
    seen = (sample.where(held)
            .select("lang", F.sqrt(F.char_length("text")).alias("root"),
                    _prediction(models, F.col("text")).alias("p"))
            .where("lang = p.lang_pred").select("lang", "root", "p.entropy"))
    usual = {r.lang: r.mean for r in seen.groupBy("lang").agg(F.mean("entropy").alias("mean"))
             .collect()}
    if usual:
        means = F.create_map(*[F.lit(x) for pair in usual.items() for x in pair])
        excess = F.col("entropy") - means[F.col("lang")]
        most = {r.lang: (r.n, r.plain, r.scaled) for r in seen.groupBy("lang").agg(
            F.count(F.lit(1)).alias("n"), F.max(excess).alias("plain"),
            F.max(excess * F.col("root")).alias("scaled")).collect()}
        pooled = [max(m[kind] for m in most.values()) for kind in (1, 2)]

        def limit(lang: str, kind: int) -> float:
            if lang not in most:  # its usual cross-entropy is unknown
                return np.inf
            n, own = most[lang][0], most[lang][kind]
            return slack * (n * own + POOLED_TEXTS * pooled[kind - 1]) / (n + POOLED_TEXTS) or np.inf

        models.usual = np.array([usual.get(x, 0.0) for x in models.languages])
        models.excess, models.spread = (
            np.array([limit(x, kind) for x in models.languages]) for kind in (1, 2))
    return models


def _prediction(models: LanguageModels, text: Column) -> Column:
    shared = F.pandas_udf(_predictor(models),
                          "lang_pred string, score double, entropy double, accepted boolean")
    return shared(F.coalesce(text, F.lit("")))


def _predictor(models: LanguageModels):
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(models.languages, dtype=object)
        for batch in batches:
            entropy, letters = models.cross_entropy(batch.tolist())
            best, root = entropy.argmin(axis=1), np.sqrt(batch.str.len().to_numpy())
            lowest = entropy[np.arange(len(best)), best]
            excess = lowest - models.usual[best]
            # The models' share of the blame per character, sharpened: 1 when all others fail.
            odds = np.exp(-8.0 * (entropy - lowest[:, None])).sum(axis=1)
            yield pd.DataFrame({
                "lang_pred": np.where(letters, names[best], UNDECIDED),
                "score": np.where(letters, 1 / odds, 0.0), "entropy": lowest,
                "accepted": letters & ((excess <= models.excess[best])
                                       | (excess * root <= models.spread[best]))})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return predict


def identify_languages(docs: DataFrame, models: LanguageModels | None,
                       text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1), entropy and accepted to every row.

    Only the text counts. A null text or one without letters is ``und`` with
    score 0 and not accepted, and so is every text when there is no model.
    ``accepted`` is false for texts stranger than the calibration allows.
    Columns of these names are replaced; all others are kept.
    """
    if models is None:
        return docs.withColumns({"lang_pred": F.lit(UNDECIDED), "score": F.lit(0.0),
                                 "entropy": F.lit(0.0), "accepted": F.lit(False)})
    kept = [F.col(f"`{c}`") for c in docs.columns
            if c not in ("lang_pred", "score", "entropy", "accepted")]
    return (docs.select(*kept, _prediction(models, F.col(text_col)).alias("__language"))
            .select(*kept, "__language.*"))
