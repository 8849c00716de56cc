"""Jaccard join of documents on word n-grams, with prefix filters under several token orders.

If two sets are similar enough, then under any order of all tokens their first few tokens have one
in common. The first order puts shingles with rare words first, so unrelated documents seldom
meet, and prefixes are a little longer than needed, so that similar sets share several tokens:
a distributed join on these prefixes gives the candidates. Before two candidates are
compared in full, they must also share a prefix token under two further orders, rising and
falling hash value. The result is exact: an order only decides which pairs are looked at early.

Groups of many near copies are not expanded into rows of pairs. Documents that share most of their
prefix tokens with one and the same text are first compared among themselves, block by block, and
only their groups leave a task; pairs are then made only across such hubs and groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triageflow.llm.components import connected_components
from triageflow.session import broadcast_if_small, cut_lineage, stored

#: Words are counted in this many hash buckets; words seen fewer than RARE times are all equally rare.
WORD_BUCKET_BITS, RARE = 22, 16
#: Tokens that prefixes are longer by than one common token needs; similar sets then share one more for each.
LONGER = 7
#: Prefix tokens are gathered in 2 ** BUCKET_BITS groups; in a group, 32 further bits tell them apart.
BUCKET_BITS = 10
_SPACES = np.isin(np.arange(256), [0x20, *range(9, 14)])
_MIX, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x2545F4914F6CDD1D)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTES = _byte_values()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))


def text_blocks(texts: pa.Array, size: int = 500_000) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes, in runs of about ``size`` bytes; a null text is empty."""
    block, total = [], 0
    for t in texts:
        raw = t.as_buffer().to_pybytes() if t.is_valid else b""
        block.append(raw)
        total += len(raw)
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Blocks of texts with the rows that belong to them."""
    for batch in batches:
        at = 0
        for block in text_blocks(batch["text"]):
            yield batch.slice(at, len(block)), block
            at += len(block)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and each text's first word's number (and the end).

    Words end at ASCII white space. The hash of a word is a difference of running sums over all
    bytes, divided by the power at its start, so all words are hashed at once.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = _SPACES[data]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(~before & space)
    power = np.full(len(data), _MIX, dtype=np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    inverse = np.full(len(data), np.uint64(pow(int(_MIX), -1, 1 << 64)), dtype=np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    sums = np.concatenate(([np.uint64(0)], np.add.accumulate(_BYTES[data] * power)))
    texts_at = np.cumsum([0] + [len(t) + 1 for t in texts])
    return _mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, texts_at)


def shingle_sets(texts: list[bytes], size: int, classes: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Each text's distinct shingles as sorted hashes, and how common their rarest word is.

    A text with fewer than ``size`` words is one shingle as a whole; one without words has none.
    """
    words, first = word_hashes(texts)
    whole = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        whole = whole * _ODD + words[k:k + len(whole)]
    whole = _mixed(whole)
    common = None
    if classes is not None:
        of_word = classes[words >> np.uint64(64 - WORD_BUCKET_BITS)]
        common = of_word[:len(whole)].copy()
        for k in range(1, size):
            np.minimum(common, of_word[k:k + len(whole)], out=common)
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if hi - lo >= size:
            if common is None:
                yield np.unique(whole[lo:hi - size + 1]), None
            else:
                found, at = np.unique(whole[lo:hi - size + 1], return_index=True)
                yield found, common[lo + at]
        else:
            short = np.full(int(hi > lo), hi - lo, dtype=np.uint64)
            for k in range(lo, hi):
                short = _mixed(short * _ODD + words[k:k + 1])
            yield short, np.zeros(len(short), dtype=np.uint8)


def prefix_length(n: int, percent: int) -> int:
    """How many first tokens of a set of ``n`` must hold one of any set that similar."""
    return n - -(-n * percent // 100) + 1 if n else 0


def least_shared(n: Column, percent: int) -> Column:
    """How many tokens of prefixes that are ``LONGER`` a set of ``n`` has in common with any set that similar."""
    return F.least(F.lit(1 + LONGER), F.ceil(n * percent / 100))


def prefix_groups(first: int, prefixes: list[np.ndarray]) -> pa.RecordBatch:
    """Tokens of consecutive sets, numbered from ``first``, in one row for each bucket: their hashes and whose they are."""
    tokens = np.concatenate(prefixes)
    owners = np.repeat(np.arange(len(prefixes), dtype=np.uint16), [len(p) for p in prefixes])
    bucket = (tokens >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    parts = lambda values: pa.array([v.tobytes() for v in np.split(values[order], starts[1:])][:len(found)], pa.binary())
    return pa.RecordBatch.from_pydict({"number": pa.array(np.full(len(found), first)), "bucket": pa.array(found),
                                       "tokens": parts((tokens >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)), "owners": parts(owners)})


def repeated_tokens(groups: pa.Table) -> pa.Table:
    """``token`` and ``number`` of its set for all tokens of one bucket that occur more than once."""
    tokens = np.concatenate([np.frombuffer(t.as_buffer(), np.uint32) for t in groups["tokens"]])
    order = np.argsort(tokens, kind="stable")
    same = np.diff(tokens[order]) == 0
    again = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    numbers = np.concatenate([n + np.frombuffer(o.as_buffer(), np.uint16).astype(np.int64)
                              for n, o in zip(groups["number"].to_pylist(), groups["owners"], strict=True)])
    return pa.table({"token": tokens[again].astype(np.int64) | groups["bucket"][0].as_py() << 32, "number": numbers[again]})


def reaches(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` tokens with so many shared ones reach ``percent`` of Jaccard similarity."""
    return (100 + percent) * shared >= percent * (a + b)


def miscounts(a: np.ndarray, b: np.ndarray, repeats: np.ndarray, kind: type) -> np.ndarray:
    """How far the number of shared tokens may be off when sets of ``a`` and ``b`` tokens are compared by part of each hash.

    ``repeats`` counts the tokens that can't be told from others of their own set. Tokens of
    different sets that look equal are rare: their expected number, and far more than chance adds to it.
    """
    if kind is np.uint64:
        return np.zeros(np.broadcast_shapes(np.shape(a), np.shape(b)))
    expected = a / 2.0**32 * b
    return repeats + np.ceil(3 + expected + 10 * np.sqrt(expected))


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool | None:
    """Whether two sorted sets reach ``percent`` of Jaccard similarity; None if halved hashes can't tell.

    Rising and falling hash value are two token orders, whose prefixes are the arrays' two ends;
    both must meet before the sets are intersected.
    """
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    p, q = prefix_length(len(a), percent), prefix_length(len(b), percent)
    for x, y in ((a[:p], b[:q]), (a[-p:], b[-q:])):
        at = np.searchsorted(y, x)
        if not (y[np.minimum(at, len(y) - 1)] == x).any():
            return False
    at = np.searchsorted(b, a)
    shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    repeats = int((a[1:] == a[:-1]).sum() + (b[1:] == b[:-1]).sum())
    off = float(miscounts(len(a), len(b), repeats, a.dtype.type))
    sure, possible = (bool(reaches(shared + d, len(a), len(b), percent)) for d in (-off, off))
    return sure if sure == possible else None


def word_classes(docs: DataFrame) -> np.ndarray:
    """For each word bucket 0 if its words are rare, else a number that grows with how common they are.

    Counts every word of every text. The table has a fixed size, 4 MB, whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << WORD_BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                seen, n = np.unique(word_hashes(block)[0] >> np.uint64(64 - WORD_BUCKET_BITS), return_counts=True)
                total[seen.astype(np.int64)] += n
        used = np.flatnonzero(total)
        for i in range(0, len(used), 1 << 16):
            part = used[i:i + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(part.astype(np.int32)), "n": pa.array(total[part])})

    counts = (docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= RARE).select("bucket", (F.log2("n") * 8).cast("smallint").alias("level")).toArrow())
    classes = np.zeros(1 << WORD_BUCKET_BITS, dtype=np.uint8)
    classes[counts["bucket"].to_numpy()] = np.minimum(counts["level"].to_numpy(), 255)
    return classes


SIGNED = "doc_id long, text_hash long, n int, entity long, number long, bucket int, tokens binary, owners binary"


def _filled(rows: pa.RecordBatch) -> pa.RecordBatch:
    """``rows`` with all columns of ``SIGNED``, those that they lack being null."""
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in SIGNED.split(", ")]
    return pa.RecordBatch.from_arrays([rows[name] if name in rows.schema.names else pa.nulls(len(rows), types[kind]) for name, kind in fields],
                                      [name for name, _ in fields])


def _entity(raw: bytes) -> int:
    return xxhash.xxh3_64_intdigest(raw) - (1 << 63)


def text_hash(text: Column) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text.cast("string"))


def link_documents(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link as in ``group_documents``; ``component_id`` is the smallest id reachable by
    links, itself included. Rows with one id and equal texts are one document.
    """
    member = group_documents(docs, size, percent, id_col, text_col)
    smallest = member.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return (member.join(smallest, "group", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id")))


def group_documents(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, its number of shingles ``n`` and its ``group``.

    A document's set holds its distinct shingles of ``size`` words (a shorter text is one
    shingle). Two documents link when their sets have a Jaccard similarity of ``percent`` or more;
    a group holds all that links reach. A document without words has none, and one without an id
    links with nothing but equal sets.

    Documents with equal sets are handled as one from the start.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    classes = spark.sparkContext.broadcast(word_classes(rows))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = first = TaskContext.get().partitionId() << 40
        waiting, total, none = [], 0, np.zeros(0, dtype=np.uint64)
        for own, block in _row_blocks(batches):
            n, entities, seen = [], [], set()
            if waiting and (total > 1 << 20 or len(waiting) + len(block) > 1 << 16):
                yield _filled(prefix_groups(first, waiting))
                first, waiting, total = number, [], 0
            for has_id, (tokens, common) in zip(own["doc_id"].is_valid().to_pylist(), shingle_sets(block, size, classes.value), strict=True):
                n.append(len(tokens))
                entity = _entity(tokens.tobytes()) if len(tokens) else None
                entities.append(entity)
                if entity is None or not has_id or entity in seen:  # copies within a block need one prefix only
                    waiting.append(none)
                else:
                    seen.add(entity)
                    order = np.argsort(common, kind="stable")
                    waiting.append(tokens[order[:prefix_length(len(tokens), percent) + LONGER]])
                    total += len(waiting[-1])
            yield _filled(pa.RecordBatch.from_pydict({"doc_id": own["doc_id"], "text_hash": own["text_hash"], "n": pa.array(n, pa.int32()),
                                                      "entity": pa.array(entities, pa.int64()), "number": pa.array(range(number, number + len(n)))}))
            number += len(n)
        if waiting:
            yield _filled(prefix_groups(first, waiting))

    read = stored(rows.withColumn("text_hash", text_hash(F.col("text"))).mapInArrow(sign, SIGNED), "shingles")
    signed = read.where("bucket is null").select("doc_id", "text_hash", "n", "entity", "number")
    repeated = (read.where("bucket is not null").select("number", "bucket", "tokens", "owners")
                .groupBy("bucket").applyInArrow(repeated_tokens, "token long, number long"))
    tokens = repeated.join(signed, "number").select(F.struct("entity", "n").alias("set"), "token")
    same = Window.partitionBy("token")
    held = tokens.repartition("token").distinct().withColumn("held", F.count(F.lit(1)).over(same)).where("held > 1")
    counted = stored(held, "shared-tokens")
    enough = counted.groupBy("set").count().where(F.col("count") >= least_shared(F.col("set.n"), percent)).select("set")
    shared = stored(counted.join(enough, "set", "left_semi"), "shared-tokens")

    sets_of = lambda entities, kind: _sets_of(rows, signed, entities, size, kind)
    sets = sets_of(shared.select("set.entity"), np.uint32)
    # A text that many others were copied from shares more tokens than any of its copies do.
    weights = shared.groupBy("set").agg(F.sum("held").alias("weight"))
    leading = shared.join(weights, "set").withColumn("first", F.max(F.struct("weight", "set")).over(same)["set"])
    often = leading.groupBy(F.col("set.entity").alias("entity"), F.col("first.entity").alias("hub")).count()
    hubs = cut_lineage(often.groupBy("entity").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")))
    groups = cut_lineage(connected_components(_links_around_hubs(hubs, sets, sets_of, percent)))

    grouped = (shared.select("token", "set", F.col("set.entity").alias("entity")).join(hubs, "entity")
               .join(groups, F.col("entity") == F.col("id"), "left")
               .select("token", "set", "hub", F.coalesce("component", "entity").alias("group")))
    mixed = (grouped.withColumn("low", F.min(F.struct("hub", "group")).over(same)).withColumn("high", F.max(F.struct("hub", "group")).over(same))
             .where("low.hub != high.hub").select("token", "set", "hub", "group"))
    near = lambda x, y: 100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"])
    x, y = mixed.alias("x"), mixed.alias("y")
    across = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.group") != F.col("y.group")) & (F.col("x.hub") != F.col("y.hub"))
                     & (F.col("x.set.entity") < F.col("y.set.entity")) & near(F.col("x.set"), F.col("y.set")))
              .select(F.col("x.set.entity").alias("a"), F.col("y.set.entity").alias("b"), F.greatest("x.set.n", "y.set.n").alias("n"))
              .groupBy("a", "b", "n").count().where(F.col("count") >= least_shared(F.col("n"), percent)).select("a", "b"))
    more = _alike_pairs(across, sets, sets_of, percent)
    joined = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    return (signed.select("doc_id", "text_hash", "n", "entity").join(joined, F.col("entity") == F.col("id"), "left")
            .select("doc_id", "text_hash", "n", F.coalesce("component", "entity").alias("group")))


def _sets_of(rows: DataFrame, signed: DataFrame, entities: DataFrame, size: int, kind: type) -> DataFrame:
    """The shingle set of each of ``entities``: ``entity`` and ``tokens``, the hashes in order.

    Of kind ``uint32`` are the upper halves of the hashes, which halves what is moved. They decide
    all pairs but those so close to the threshold that two hashes with equal halves might matter.
    """
    shift = np.uint64(64 - 8 * np.dtype(kind).itemsize)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, block in _row_blocks(batches):
            found = zip(own["entity"].to_pylist(), shingle_sets(block, size), strict=True)
            rows = [(e, (s >> shift).astype(kind).tobytes()) for e, (s, _) in found if _entity(s.tobytes()) == e]
            yield pa.RecordBatch.from_arrays([pa.array([e for e, _ in rows], pa.int64()), pa.array([f for _, f in rows], pa.binary())], ["entity", "tokens"])

    one_each = signed.groupBy("entity").agg(F.min("doc_id").alias("doc_id"))
    wanted = cut_lineage(one_each.join(entities.distinct(), "entity").select("doc_id", "entity"))
    texts = rows.join(broadcast_if_small(wanted, 1 << 20), "doc_id")
    return cut_lineage(texts.select("entity", "text").mapInArrow(whole, "entity long, tokens binary"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets, by products of 0/1 matrices over the tokens they share."""
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.concatenate(([True], tokens[1:] != tokens[:-1]))
    number = np.cumsum(new) - 1
    common = np.bincount(number)[number] > 1
    number, owner = np.unique(number[common], return_inverse=True)[1], owner[common]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    cuts = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else -1) + 4097, 4096))
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[lo:hi], number[lo:hi] % 4096] = 1
        total += has @ has.T
    return total


def linked_rows(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, bool]:
    """For each set the first one that similar sets lead to, and whether halved hashes leave open if more are linked."""
    n, shared = np.array([len(s) for s in sets]), shared_counts(sets)
    repeats = np.array([int((s[1:] == s[:-1]).sum()) for s in sets])
    off = miscounts(n[:, None], n[None, :], repeats[:, None] + repeats[None, :], sets[0].dtype.type)
    a, b = np.nonzero(np.triu(reaches(shared - off, n[:, None], n[None, :], percent), 1))
    root = np.arange(len(sets))
    while True:
        before, low = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    possible = reaches(shared + off, n[:, None], n[None, :], percent)
    return root, bool((possible & (root[:, None] != root[None, :])).any())


def _links_around_hubs(hubs: DataFrame, sets: DataFrame, sets_of, percent: int, block_rows: int = 256) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets with one hub into groups.

    A hub with very many sets is cut into blocks, and pairs of blocks are compared in separate tasks.
    Blocks that halved hashes can't decide are compared again by whole ones.
    """
    def compare(kind: type):
        def run(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("cell")
            cell, entity = rows["cell"].to_numpy(), rows["entity"].to_numpy()
            tokens = rows["tokens"].combine_chunks()
            starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True]))).tolist()
            out, open_cells = [np.zeros((0, 2), dtype=np.int64)], []
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                if hi - lo > 1:
                    root, undecided = linked_rows([np.frombuffer(t.as_buffer(), dtype=kind) for t in tokens[lo:hi]], percent)
                    linked = root != np.arange(hi - lo)
                    out.append(np.stack((entity[lo:hi][linked], entity[lo:hi][root[linked]]), axis=1))
                    open_cells += [cell[lo]] * undecided
            a, b = np.concatenate(out).T
            none = pa.nulls(len(open_cells), pa.int64())
            return pa.table({"a": pa.chunked_array([pa.array(a), none]), "b": pa.chunked_array([pa.array(b), none]),
                             "cell": pa.chunked_array([pa.nulls(len(a), pa.int64()), pa.array(open_cells, pa.int64())])})
        return run

    def compared(placed: DataFrame, sets: DataFrame, kind: type) -> DataFrame:
        tasks = max(1, placed.count() // 1000)
        return (sets.join(broadcast_if_small(placed, 1 << 20), "entity").withColumn("task", F.pmod("cell", F.lit(tasks)))
                .groupBy("task").applyInArrow(compare(kind), "a long, b long, cell long"))

    sizes = hubs.groupBy("hub").count().where("count > 1").select("hub", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    placed = hubs.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("entity"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = cut_lineage(placed.select("entity", F.xxhash64("hub", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))
    found = cut_lineage(compared(placed, sets, np.uint32))
    links, undecided = found.where("cell is null").select("a", "b"), found.where("cell is not null").select("cell")
    if undecided.isEmpty():
        return links
    again = cut_lineage(placed.join(undecided, "cell", "left_semi"))
    return links.union(compared(again, sets_of(again.select("entity"), np.uint64), np.uint64).select("a", "b"))


def _alike_pairs(pairs: DataFrame, sets: DataFrame, sets_of, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar; whole hashes decide where halved ones can't."""
    def judged(pairs: DataFrame, sets: DataFrame, kind: type) -> DataFrame:
        @F.arrow_udf("boolean")
        def similar(a: pa.Array, b: pa.Array) -> pa.Array:
            tokens = lambda v: np.frombuffer(v.as_buffer(), dtype=kind)
            return pa.array([alike(tokens(x), tokens(y), percent) for x, y in zip(a, b, strict=True)], pa.bool_())

        needed = broadcast_if_small(pairs.select(F.col("a").alias("entity")).union(pairs.select("b")).distinct(), 1 << 20)
        sets = sets.join(needed, "entity", "left_semi")
        left = sets.select(F.col("entity").alias("a"), F.col("tokens").alias("of_a"))
        right = sets.select(F.col("entity").alias("b"), F.col("tokens").alias("of_b"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", similar("of_a", "of_b").alias("alike"))

    found = cut_lineage(judged(cut_lineage(pairs), sets, np.uint32))
    links, undecided = found.where("alike").select("a", "b"), found.where("alike is null").select("a", "b")
    if undecided.isEmpty():
        return links
    entities = undecided.select(F.col("a").alias("entity")).union(undecided.select("b"))
    return links.union(judged(undecided, sets_of(entities, np.uint64), np.uint64).where("alike").select("a", "b"))
