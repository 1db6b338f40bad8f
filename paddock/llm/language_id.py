"""Language of texts by a linear-chain conditional random field over words.

Every word is scored for each language by the weights of its character n-grams
(two to four bytes with the blanks around the word, so beginnings and endings
count as affixes) and of itself if it is in the lexicon. Learned transition
weights say how likely the language changes between neighbouring words, and the
forward-backward algorithm gives each word's language within its whole text.
Code-switched texts so get a share for each of their languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import as_bytes, text_slices

UNKNOWN = "und"
#: Texts per language to learn from, about, and the longest that are used whole.
SAMPLE_ROWS = 150
SAMPLE_BYTES = 20_000
#: Characters used of longer ones, from the first letter on.
EXCERPT_CHARS = 5_000
TABLE_BITS = 16
LEXICON_WORDS = 20_000
STEPS = 15
#: A-Z become lower case; ASCII characters that are no letters become blanks.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)
)


def has_letter(text: bytes) -> bool:
    """Whether a text has any letter of any script."""
    folded = text.translate(_FOLD)
    if folded.isspace() or not folded:
        return False
    return any(97 <= b <= 122 for b in folded[:200]) or any(
        c.isalpha() for c in folded.decode("utf-8", "replace")
    )


class Words:
    """The words of several texts with the places of their features in the weight tables."""

    def __init__(self, texts: list[bytes], lexicon: dict[bytes, int]):
        words = [t.translate(_FOLD).split() for t in texts]
        self.sizes = np.array([len(w) for w in words], dtype=np.int64)
        flat = [w for own in words for w in own]
        self.entries = np.array([lexicon.get(w, 0) for w in flat], dtype=np.int32)
        data = np.frombuffer(b"   " + b" ".join(flat) + b" ", dtype=np.uint8).astype(np.uint32)
        lengths = np.array([len(w) + 1 for w in flat], dtype=np.int64)
        self.starts = np.cumsum(lengths) - lengths
        self.lengths = lengths
        mask = np.uint32((1 << TABLE_BITS) - 1)
        pair = data[2:-1] * np.uint32(0x01000193) + data[3:]
        triple = pair + data[1:-2] * np.uint32(0x9E3779B1)
        four = triple + data[:-3] * np.uint32(0x85EBCA6B)
        size = int(lengths.sum())
        self.grams = [
            ((g * np.uint32(0x2C1B3C6D + 2 * i)) >> np.uint32(7) & mask)[:size]
            for i, g in enumerate((pair, triple, four))
        ]

    def scores(self, tables: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
        """Unnormalised log weights, one row per word and one column per language."""
        if not len(self.entries):
            return np.zeros((0, lexicon.shape[1]), dtype=np.float32)
        total = tables[0][self.grams[0]]
        for table, gram in zip(tables[1:], self.grams[1:]):
            total += table[gram]
        return np.add.reduceat(total, self.starts, axis=0) + lexicon[self.entries]


def forward_backward(
    scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of every word and the expected number of moves between languages.

    ``sizes`` are the lengths of the chains laid end to end in ``scores``. All
    chains advance together, one word at a time, longest first.
    """
    count = moves.shape[0]
    expected = np.zeros((count, count))
    if not len(scores):
        return scores, expected
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(sizes), dtype=np.int64)
    rank[order] = np.arange(len(sizes))
    begins = np.cumsum(sizes) - sizes
    time = np.arange(len(scores)) - np.repeat(begins, sizes)
    active = np.bincount(time)
    offsets = np.append(0, np.cumsum(active))
    place = offsets[time] + np.repeat(rank, sizes)
    weights = np.empty_like(scores)
    weights[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves).astype(scores.dtype)
    ones = np.ones((count, 1), dtype=scores.dtype)
    state = np.empty_like(weights)
    before = weights[: active[0]]
    state[: active[0]] = before / (before @ ones)
    bounds = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
    for (a, _), (b, c) in zip(bounds, bounds[1:]):
        now = (state[a : a + c - b] @ step) * weights[b:c]
        now /= now @ ones
        state[b:c] = now
    after = np.ones((active[0], count), dtype=scores.dtype)
    for (a, _), (b, c) in zip(bounds[-2::-1], bounds[:0:-1]):
        message = weights[b:c] * after[: c - b]
        back = message @ step.T
        flow = state[a : a + c - b]
        norm = (flow * back) @ ones
        expected += (flow / norm).T @ message * step
        # A word's own state is done once the flow into it has been counted.
        state[b:c] *= after[: c - b]
        after[: c - b] = back / (back @ ones)
    state /= state @ ones
    first = state[: active[0]] * after
    state[: active[0]] = first / (first @ ones)
    return state[place], expected


class LanguageModel:
    """Weights of the field: n-gram tables, lexicon and transitions."""

    def __init__(self, texts: list[bytes], labels: list[str]):
        self.languages = sorted(set(labels))
        count = len(self.languages)
        seen = Counter(w for t in texts for w in t.translate(_FOLD).split())
        common = sorted((w for w in seen if seen[w] > 1), key=lambda w: (-seen[w], w))
        self.lexicon = {w: i + 1 for i, w in enumerate(common[:LEXICON_WORDS])}
        self.tables = np.zeros((3, 1 << TABLE_BITS, count), dtype=np.float32)
        self.entries = np.zeros((len(self.lexicon) + 1, count), dtype=np.float32)
        self.moves = np.zeros((count, count))
        if count > 1:
            self._fit(Words(texts, self.lexicon), [self.languages.index(x) for x in labels])

    def _fit(self, words: Words, labels: list[int]) -> None:
        """Gradient ascent of the likelihood, with a step size for each weight.

        Eight texts in a row make one chain, so that changes of language occur.
        """
        count = len(self.languages)
        truth = np.repeat(np.array(labels), words.sizes)
        chains = np.add.reduceat(words.sizes, np.arange(0, len(words.sizes), 8))
        ends = np.cumsum(chains)
        inner = np.ones(len(truth), dtype=bool)
        inner[ends[ends < len(truth)]] = False
        seen = np.zeros((count, count))
        np.add.at(seen, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
        owner = np.repeat(np.arange(len(truth)), words.lengths)
        total = len(truth)
        squares = [np.full_like(t, 1e-8) for t in (*self.tables, self.entries, self.moves)]
        for _ in range(STEPS):
            found, moved = forward_backward(words.scores(self.tables, self.entries), chains, self.moves)
            error = -found
            error[np.arange(total), truth] += 1
            spread = error[owner]
            for k, (weights, places, change) in enumerate([
                *[(t, g, spread) for t, g in zip(self.tables, words.grams)],
                (self.entries, words.entries, error),
            ]):
                slope = np.stack(
                    [np.bincount(places, change[:, c], len(weights)) for c in range(count)], axis=1
                ) / total
                squares[k] += slope**2
                weights += 0.3 * slope / np.sqrt(squares[k])
            self.entries[0] = 0
            slope = (seen - moved) / total
            squares[-1] += slope**2
            self.moves += 0.3 * slope / np.sqrt(squares[-1])

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the mean probability of each language over its words."""
        words = Words(texts, self.lexicon)
        found, _ = forward_backward(words.scores(self.tables, self.entries), words.sizes, self.moves)
        owner = np.repeat(np.arange(len(texts)), words.sizes)
        sums = [np.bincount(owner, found[:, c], len(texts)) for c in range(found.shape[1])]
        return np.stack(sums, axis=1) / np.maximum(words.sizes, 1)[:, None]


def learn_languages(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of the languages in column ``lang``, learned from column ``text``.

    About ``rows`` texts per language, chosen by a hash over all rows, go into
    it, those over ``SAMPLE_BYTES`` with an excerpt. Texts without words are not used.
    Fitting a bounded sample is the only step outside Spark's tasks.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = F.lit(False)
    draw = F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000))
    for lang, count in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < 1_000_000 * rows / count))
    begin = F.greatest(F.regexp_instr("text", F.lit(r"(\p{L})")), F.lit(1))
    excerpt = F.substr(F.col("text"), begin, F.lit(EXCERPT_CHARS))
    used = F.when(F.octet_length("text") > SAMPLE_BYTES, excerpt).otherwise(F.col("text"))
    sample = usable.where(chosen).select(used.alias("text"), "lang", F.xxhash64("text").alias("order"))
    found = sorted(sample.limit(2 * rows * max(1, len(counts))).collect(), key=lambda r: (r["order"], r["text"]))
    found = [(r["text"].encode("utf-8"), r["lang"]) for r in found]
    found = [(t, lang) for t, lang in found if has_letter(t)]
    return LanguageModel([t for t, _ in found], [lang for _, lang in found])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` (all columns) plus lang_pred, score and lang_shares.

    ``score`` is the share of the text's words that the language gets, and
    ``lang_shares`` has those of all languages, most first. A null text or one
    without a letter is ``und`` with score 0, and so is every text if the model
    has learned no language. Repeated rows get equal answers. Columns of
    ``documents`` with the names added here are replaced.
    """
    kept = documents.drop("lang_pred", "score", "lang_shares")
    frame = kept.withColumns({
        "lang_pred": F.lit("").cast("string"), "score": F.lit(0.0),
        "lang_shares": F.lit("").cast("string"),
    })
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for rows in text_slices(batches):
            texts = as_bytes(rows["text"])
            known = np.array([bool(languages) and has_letter(t) for t in texts])
            if known.any():
                shares = shared.value.shares([t if k else b"" for t, k in zip(texts, known)])
            else:
                shares = np.zeros((len(texts), 1))
            order = np.argsort(-shares, axis=1, kind="stable")
            best = [languages[o[0]] if k else UNKNOWN for o, k in zip(order, known)]
            scores = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
            parts = [
                ",".join(f"{languages[i]}:{s[i]:.3f}" for i in o if s[i] >= 0.0005) if k else ""
                for o, s, k in zip(order, shares, known)
            ]
            columns = rows.columns[:-3] + [
                pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(parts, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, rows.schema.names)

    return frame.mapInArrow(identify, frame.schema)
