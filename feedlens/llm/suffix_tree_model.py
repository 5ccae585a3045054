"""Language-model scores from a probabilistic suffix tree.

The tree predicts each token from the tokens before it.  Words that occur
``LEAST`` times or more are symbols of their own, and rarer ones share a
symbol with the rare words of the same ending.  A context is a sequence of up
to ``DEPTH`` symbols.  It stays when it occurs ``LEAST`` times or more and the
distribution of its next symbol diverges from that of its shorter suffix;
distributions are smoothed towards that suffix, and every token is scored in
the state of the longest context that was kept.

Both limits are absolute counts, so the tree grows with the corpus.  It is
never in one place: a block of texts lists its distinct words, grams and
contexts, their counts are added up by ranges of their keys, and the sums
return to the blocks that asked for them.  With them, frequent words and grams
get short numbers, and longer grams are pairs of such numbers: these take a
fraction of the space of hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.blocks import BLOCK_BYTES, Block, blocks_of, pack_blocks
from feedlens.llm.words import lower_bytes, range_hash, running_hash, slices, word_bounds
from feedlens.session import checkpoint_root

DEPTH = 3
LEAST = 20
GAIN_UNIT = 2.0**-20  # whole units add up to the same sum in any order
ENDINGS = 256
BEGIN, END = ENDINGS, ENDINGS + 1

CODED = "block long, ids binary, sizes binary, tokens binary, words binary, endings binary"
ASKED = "kind int, block long, bucket int, keys binary, sums binary"
ANSWER = "kind int, block long, bucket int, n int, frequent int, codes binary, often binary, sums binary, first binary"
PLACE = ["kind", "block", "bucket", "n"]
WORDS, CONTEXTS = 0, DEPTH  # kinds between them are grams by length, later ones contexts by length

Learns = Callable[[np.ndarray], np.ndarray]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and the place of each value among them."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]] if len(values) else np.zeros(0, dtype=bool)
    at = np.empty(len(values), dtype=np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[new], at


@dataclass
class Texts:
    """Texts of a block as places in ``words``, each between a begin (0) and an end (1)."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    endings: np.ndarray


PARTS = {"ids": np.int64, "sizes": np.int64, "tokens": np.uint8, "endings": np.int16}


def _coded(block: Block) -> Texts:
    hashes, endings, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int16)], [np.zeros(0, dtype=np.int64)]
    for low, high in slices(block.offsets):
        begin, end = block.offsets[low], block.offsets[high]
        data = lower_bytes(block.body[begin:end])
        a, b, first = word_bounds(data, block.offsets[low : high + 1] - begin)
        hashes.append(range_hash(running_hash(data), a, b))
        endings.append(((data[b - 1].astype(np.int64) * 31 + data[np.maximum(b - 2, a)]) % ENDINGS).astype(np.int16))
        counts.append(np.diff(first))
    words, at = _distinct(np.concatenate(hashes))
    ending = np.zeros(len(words), dtype=np.int16)
    ending[at] = np.concatenate(endings)
    sizes = np.concatenate(counts) + 2
    ends = np.cumsum(sizes)
    tokens = np.full(int(sizes.sum()), -1, dtype=np.int32)
    tokens[ends - sizes], tokens[ends - 1] = 0, 1
    tokens[tokens < 0] = at + 2
    return Texts(block.ids, sizes, tokens, np.r_[np.arange(2, dtype=np.uint64), words], np.r_[np.int16(BEGIN), np.int16(END), ending])


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, block in blocks_of(batch):
            texts = _coded(block)
            # Common words get small numbers, whose upper bytes take next to no space when they stand together.
            # Hashes still rise among the many words that are equally common.
            order = np.argsort(-np.bincount(texts.tokens, minlength=len(texts.words)), kind="stable")
            number_of = np.empty(len(order), dtype=np.int32)
            number_of[order] = np.arange(len(order))
            tokens = number_of[texts.tokens].view(np.uint8).reshape(-1, 4).T
            parts = {"ids": texts.ids, "sizes": texts.sizes, "tokens": tokens, "endings": texts.endings[order]}
            packed = {name: zstandard.compress(parts[name].astype(kind).tobytes(), 1) for name, kind in PARTS.items()} | {"words": _steps(texts.words[order])}
            names = ["ids", "sizes", "tokens", "words", "endings"]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([packed[name]], pa.binary()) for name in names)], names=["block", *names])


def _texts(row: pa.Table) -> Texts:
    ids, sizes, tokens, endings = (np.frombuffer(zstandard.decompress(row[name][0].as_py()), dtype=kind) for name, kind in PARTS.items())
    words = _from_steps(row["words"][0].as_py())
    order = np.argsort(words)
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    return Texts(ids, sizes, place[np.ascontiguousarray(tokens.reshape(4, -1).T).view(np.int32).ravel()], words[order], endings[order])


def _packed(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes with equal places side by side, as most of these are alike and compress well."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


def _steps(values: np.ndarray) -> bytes:
    """Numbers, most of them rising, as the steps between them."""
    return _packed(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _width(span: int) -> int:
    """Bits of the numbers below ``span``; past 64, numbers can clash as hashes can."""
    return min(64, max(1, (span - 1).bit_length()))


def _spread(numbers: np.ndarray, width: int) -> np.ndarray:
    """Different keys for different numbers of ``width`` bits, evenly spread over 64 bits of which only the upper ``width`` are used."""
    most = np.uint64(2**width - 1)
    x = numbers * np.uint64(0x9E3779B97F4A7C15) & most
    x ^= x >> np.uint64((width + 1) // 2)
    return x * np.uint64(0xBF58476D1CE4E5B9) << np.uint64(64 - width)


def _ask(kind: int, number: int, keys: np.ndarray, sums: np.ndarray, buckets: int, width: int = 64, codes: np.ndarray | None = None) -> pa.Table:
    """One row per range of keys, with the sorted ``keys`` in it and what the block adds to their sums, in whole numbers.

    Keys that were asked for before go by their ``codes``, which take less space.
    """
    bounds = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(bounds))
    cut, sent = [(int(bounds[i]), int(bounds[i + 1])) for i in full], keys >> np.uint64(64 - width) if codes is None else codes // np.uint64(buckets)
    return pa.table({
        "kind": pa.array(np.full(len(full), kind, dtype=np.int32)), "block": pa.array(np.full(len(full), number, dtype=np.int64)), "bucket": pa.array(full.astype(np.int32)),
        "keys": pa.array([_steps(sent[a:b]) for a, b in cut], pa.binary()), "sums": pa.array([_packed(sums[a:b].astype(np.int64)) for a, b in cut], pa.binary())})


def _add_up(rows: pa.Table) -> pa.Table:
    """Sums over all blocks, in the order in which each block asked, which of them reach ``LEAST``, and whether it is the first to ask.

    The code of a key that reaches ``LEAST`` is its place among all such keys of the range.

    Of contexts, the first sum tells whether they stay and is not sent back; the others are 0 where they do not.
    """
    keys = [_from_steps(k.as_py()) for k in rows["keys"]]
    ends = np.cumsum([len(k) for k in keys])
    distinct, at = _distinct(np.concatenate(keys))
    parts = np.concatenate([_unpacked(s.as_py(), np.int64) for s in rows["sums"]]).reshape(len(at), -1)
    sums = np.stack([np.bincount(at, column, len(distinct)) for column in parts.T], axis=1).astype(np.int64)
    cut = list(zip(ends - [len(k) for k in keys], ends, strict=True))
    if rows["kind"][0].as_py() > CONTEXTS:
        frequent, sums = 0, np.where(sums[:, :1] > 0, sums[:, 1:], 0)
        parts = dict.fromkeys(("codes", "often", "first"), lambda a, b: b"")
    else:
        one = np.empty(len(distinct), dtype=np.int64)
        one[at] = np.arange(len(at))
        first = np.zeros(len(at), dtype=bool)
        first[one] = True
        often = sums[:, 0] >= LEAST
        frequent, code, often = int(often.sum()), np.cumsum(often)[at] - 1, often[at]
        parts = {"codes": lambda a, b: _steps(code[a:b][often[a:b]]), "often": lambda a, b: np.packbits(often[a:b]).tobytes(), "first": lambda a, b: np.packbits(first[a:b]).tobytes()}
    parts["sums"] = lambda a, b: _packed(sums[at[a:b]])
    return pa.table({"kind": rows["kind"], "block": rows["block"], "bucket": rows["bucket"], "n": pa.array([len(k) for k in keys], pa.int32()), "frequent": pa.array([frequent] * len(keys), pa.int32())}
                    | {name: pa.array([parts[name](a, b) for a, b in cut], pa.binary()) for name in ("codes", "often", "sums", "first")})


def _in_order(answers: pa.Table, kind: int, column: str) -> list[tuple[int, bytes, int]]:
    rows, buckets = np.flatnonzero(answers["kind"].to_numpy() == kind), answers["bucket"].to_numpy()
    return [(int(buckets[i]), answers[column][i].as_py(), answers["n"][i].as_py()) for i in rows[np.argsort(buckets[rows])].tolist()]


def _sums(answers: pa.Table, kind: int) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(_unpacked(data, np.int64) for _, data, _ in _in_order(answers, kind, "sums"))])


def _codes(answers: pa.Table, kind: int, buckets: int) -> np.ndarray:
    """Numbers of the frequent keys, each its own in the whole corpus."""
    return np.concatenate([np.zeros(0, dtype=np.uint64), *(_from_steps(data) * np.uint64(buckets) + np.uint64(bucket) for bucket, data, _ in _in_order(answers, kind, "codes"))])


def _flags(answers: pa.Table, kind: int, column: str) -> np.ndarray:
    parts = [np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=n) for _, data, n in _in_order(answers, kind, column)]
    return np.concatenate([np.zeros(0, dtype=np.uint8), *parts]).astype(bool)


@dataclass
class Root:
    """Totals of the corpus, and by ending the occurrences of its rare words and their weight without context."""

    total: int
    distinct: int
    n: np.ndarray
    mass: np.ndarray
    whole: float


@dataclass
class Numbers:
    """How far the numbers of symbols (0) and of frequent grams by length go, over ``buckets`` ranges of keys."""

    buckets: int
    spans: list[int]

    def width(self, length: int) -> int:
        return _width(self.spans[0] * (self.spans[length - 1] if length else 1))


class Grams:
    """The grams of a block's texts by length, the number of symbols before the last one.

    ``at[d]`` places the gram that ends at each token in the sorted ``keys[d]``,
    and ``spots[d]`` lists the tokens that have one.  The context of a gram is
    the gram one shorter that ends just before it.  ``numbers[d]`` are those of
    the symbols and of the grams that can be contexts.
    """

    def __init__(self, texts: Texts, often: np.ndarray, codes: np.ndarray, known: Numbers) -> None:
        self.texts, self.known = texts, known
        self.own = often & (texts.endings < BEGIN)
        number = texts.endings.astype(np.uint64)
        number[self.own] = codes[self.own[often]] + np.uint64(END + 1)
        symbols, self.of_word = _distinct(_spread(number, known.width(0)))
        self.numbers = [np.zeros(len(symbols), dtype=np.uint64)]
        self.numbers[0][self.of_word] = number
        self.place = np.arange(len(texts.tokens)) - np.repeat(np.cumsum(texts.sizes) - texts.sizes, texts.sizes)
        self.keys, self.at, self.spots = [symbols], [self.of_word[texts.tokens]], [np.arange(len(texts.tokens))]
        self._add(np.flatnonzero(self.place >= 1))

    def _add(self, spots: np.ndarray) -> None:
        context, last = self.numbers[-1][self.at[-1][spots - 1]], self.numbers[0][self.at[0][spots]]
        keys, found = _distinct(_spread(context * np.uint64(self.known.spans[0]) + last, self.known.width(len(self.keys))))
        at = np.full(len(self.place), -1, dtype=np.int32)
        at[spots] = found
        self.keys.append(keys), self.at.append(at), self.spots.append(spots)

    def lengthen(self, often: np.ndarray, codes: np.ndarray) -> None:
        """Adds the grams of the next length whose context is one of the longest grams so far that occur ``often``."""
        self.numbers.append(np.zeros(len(often), dtype=np.uint64))
        self.numbers[-1][often] = codes
        spots, is_context = self.spots[-1], np.r_[often, False][self.at[-1]]
        self._add(spots[(self.place[spots] >= len(self.keys)) & is_context[spots - 1]])

    def by_symbol(self, own: np.ndarray, by_ending: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.keys[0]))
        out[self.of_word] = np.where(self.own, own, by_ending[self.texts.endings])
        return out

    def steps(self, n: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the tokens whose context occurs often enough, with their contexts and grams."""
        for d in range(1, DEPTH + 1):
            spots = self.spots[d]
            spots = spots[n[d - 1][self.at[d - 1][spots - 1]] >= LEAST]
            yield d, spots, self.at[d - 1][spots - 1], self.at[d][spots]


def _per_block(coded: DataFrame, answers: DataFrame, work: Callable[[int, Texts, pa.Table], pa.Table], schema: str) -> DataFrame:
    def run(row: pa.Table, known: pa.Table) -> pa.Table:
        return work(row["block"][0].as_py(), _texts(row), known)

    return coded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def _learned(texts: Texts, learns: Learns) -> np.ndarray:
    return np.repeat(learns(texts.ids), texts.sizes)


def _ask_words(learns: Learns, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                texts = _texts(row)
                n = np.bincount(texts.tokens[_learned(texts, learns)], minlength=len(texts.words))
                yield from _ask(WORDS, row["block"][0].as_py(), texts.words, n, buckets).to_batches()

    return run


def _endings(number: int, texts: Texts, answers: pa.Table) -> pa.Table:
    """What the words first asked for by this block add to the root."""
    c, first = _sums(answers, WORDS), _flags(answers, WORDS, "first")
    seen = first & (c > 0)
    own = seen & (c >= LEAST) & (texts.endings < BEGIN)
    columns = [np.bincount(texts.endings[rows], weights, END + 1) for rows in (seen & ~own, own) for weights in (c[rows], None)]
    return pa.table({"ending": pa.array(np.arange(END + 1, dtype=np.int32))} | {k: pa.array(v.astype(np.float64)) for k, v in zip(("n", "words", "own_n", "own_words"), columns, strict=True)})


def _root(rows: list) -> Root:
    n, words, own_n, own_words = np.zeros((4, END + 1))
    for ending, *values in rows:
        n[ending], words[ending], own_n[ending], own_words[ending] = values
    mass = n + 0.5 * words
    mass[:ENDINGS] += 0.5  # for words not seen with that ending
    mass[BEGIN] = 0
    mass[END] = n[END] + 0.5
    total = n.sum() - n[BEGIN] + own_n.sum()
    return Root(int(total), int(words.sum() - words[BEGIN] + own_words.sum()), n, mass, float(mass.sum() + own_n.sum() + 0.5 * own_words.sum()))


def _ask_grams(learns: Learns, known: Numbers, length: int):
    def work(number: int, texts: Texts, answers: pa.Table) -> pa.Table:
        often = [(_flags(answers, d, "often"), _codes(answers, d, known.buckets)) for d in range(length)]
        grams = Grams(texts, *often[WORDS], known)
        for shorter in often[1:]:
            grams.lengthen(*shorter)
        spots = grams.spots[length]
        n = np.bincount(grams.at[length][spots[_learned(texts, learns)[spots]]], minlength=len(grams.keys[length]))
        return _ask(length, number, grams.keys[length], n, known.buckets, known.width(length))

    return work


def _counted(texts: Texts, answers: pa.Table, root: Root, known: Numbers) -> tuple[Grams, np.ndarray, list[np.ndarray]]:
    """All grams of a block, and how often its words and its grams occur in the corpus."""
    words, *n = (_sums(answers, d) for d in range(DEPTH + 1))
    grams = Grams(texts, words >= LEAST, _codes(answers, WORDS, known.buckets), known)
    for d, shorter in enumerate(n[:-1], 1):
        grams.lengthen(shorter >= LEAST, _codes(answers, d, known.buckets))
    return grams, words, [grams.by_symbol(words, root.n), *n]


def _ask_contexts(root: Root, known: Numbers):
    """Adds up how far each context diverges from its suffix, and how many different symbols follow it.

    Every gram is counted by the one block that asked for it first.
    """

    def work(number: int, texts: Texts, answers: pa.Table) -> pa.Table:
        grams, c, n = _counted(texts, answers, root, known)
        alone, out = grams.by_symbol(c + 0.5, root.mass) / root.whole, []
        for d, spots, _, gram in grams.steps(n):
            spot = np.full(len(grams.keys[d]), -1)
            spot[gram] = spots
            new = np.flatnonzero((spot >= 0) & _flags(answers, d, "first") & (n[d] > 0))
            spot, size = spot[new], len(grams.keys[d - 1])
            context, last = grams.at[d - 1][spot - 1], grams.at[d - 1][spot]
            shorter = alone[last] if d == 1 else n[d - 1][last] / n[d - 2][grams.at[d - 2][spot - 1]]
            total = n[d - 1][context]
            # The divergence must outweigh the cost of the context's own distribution.
            gain = np.bincount(context, n[d][new] * np.log(n[d][new] / total / shorter) - 0.5 * np.log(total), size)
            often = n[d - 1] >= LEAST
            codes = grams.numbers[d - 1][often] if d > 1 else None
            sums = np.stack([np.rint(gain / GAIN_UNIT), np.bincount(context, minlength=size)], axis=1)[often]
            out.append(_ask(CONTEXTS + d, number, grams.keys[d - 1][often], sums, known.buckets, known.width(d - 1), codes))
        return pa.concat_tables(out)

    return work


SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _score(learns: Learns, root: Root, known: Numbers):
    def work(number: int, texts: Texts, answers: pa.Table) -> pa.Table:
        grams, c, n = _counted(texts, answers, root, known)
        p = (grams.by_symbol(c + 0.5, root.mass) / root.whole)[grams.at[0]]
        for d, spots, context, gram in grams.steps(n):
            often = n[d - 1] >= LEAST
            different = np.zeros(len(often))
            different[often] = _sums(answers, CONTEXTS + d)
            rest = different / np.maximum(n[d - 1] + different, 1)
            kept = different[context] > 0
            spots, context, gram = spots[kept], context[kept], gram[kept]
            p[spots] = rest[context] * p[spots] + (1 - rest[context]) * n[d][gram] / n[d - 1][context]
        rows = len(texts.ids)
        within = np.where(grams.own | (texts.endings >= BEGIN), 0.0, np.log10((c + 0.5) / np.maximum(root.mass, 0.5)[texts.endings]))
        base = np.log10((c + 0.5) / (root.total + 0.5 * (root.distinct + 1)))
        spots = grams.spots[1]
        row, token = np.repeat(np.arange(rows), texts.sizes)[spots], texts.tokens[spots]
        return pa.table([
            pa.array(texts.ids), pa.array(~learns(texts.ids)), pa.array(texts.sizes - 1), pa.array(np.bincount(row, c[token] > 0, rows).astype(np.int64)),
            pa.array(np.bincount(row, base[token], rows)), pa.array(np.bincount(row, np.log10(p[spots]) + within[token], rows))], schema=SCORES)

    return work


def _learns(folds: int, held_out: int) -> Learns:
    """Whether a document is learned from: CRC-32 of its id as text, modulo ``folds``, is not ``held_out``."""
    return lambda ids: np.array([zlib.crc32(str(i).encode()) % folds != held_out for i in ids.tolist()], dtype=bool)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 5, held_out: int = 1) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from documents outside fold ``held_out``.  ``score`` is
    the log10 probability of the whole text under the suffix tree;
    ``base_score`` is that under single word counts with half a count for
    unseen words.  Null and empty texts consist of their end alone.  Rows
    without an id are left out; rows that repeat an id are scored one by one.
    """
    spark, learns = docs.sparkSession, _learns(folds, held_out)
    checkpoint_root(spark)

    def dealt(rows: DataFrame) -> DataFrame:
        """The rows dealt by block and checkpointed, so that later steps need not move them again.

        Their shuffle files are removed at once.  An adaptive plan would not pass the partitioning on.
        """
        settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        before = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            return rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").checkpoint()
        finally:
            for key, value in before.items():
                spark.conf.set(key, value)

    coded = dealt(pack_blocks(docs, id_col, text_col, BLOCK_BYTES // 2).mapInArrow(_code, CODED))
    buckets = max(1, coded.count())

    def add_up(asked: DataFrame) -> DataFrame:
        return dealt(asked.groupBy("kind", "bucket").applyInArrow(_add_up, ANSWER))

    def span(answers: DataFrame) -> int:
        return buckets * (answers.agg(F.max("frequent")).first()[0] or 0)

    answers = add_up(coded.mapInArrow(_ask_words(learns, buckets), ASKED))
    known = Numbers(buckets, [END + 1 + span(answers)])
    endings = _per_block(coded, answers.select(*PLACE, "sums", "first"), _endings, "ending int, n double, words double, own_n double, own_words double")
    root = _root(endings.groupBy("ending").agg(*(F.sum(c) for c in endings.columns[1:])).collect())
    # Counted length by length, as only a frequent gram can be the context of longer ones.  Until all are counted, this is all that blocks need to know.
    for length in range(1, DEPTH + 1):
        asked = _per_block(coded, answers.select(*PLACE, "codes", "often"), _ask_grams(learns, known, length), ASKED)
        counted = add_up(asked)
        known, answers = Numbers(buckets, [*known.spans, span(counted)]), answers.unionByName(counted)
    contexts = add_up(_per_block(coded, answers.select(*PLACE, "codes", "sums", "first"), _ask_contexts(root, known), ASKED))
    answers = answers.unionByName(contexts).select(*PLACE, "codes", "sums")
    scored = _per_block(coded, answers, _score(learns, root, known), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(root.total).cast("long").alias("train_tokens"), "base_score", "score")
