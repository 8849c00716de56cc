"""Each operator on small made-up rows, against plain Python: nulls, ties, repeats, empty tables, clashing column names."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from triageflow.llm import byte_bpe, chat, credentials, language, near_vectors, neighbours, packing, shingle_join, url_rules
from triageflow.llm.components import connected_components
from triageflow.llm.queries import RANK_FILE, SPLIT_PATTERN, WORD_TOKENIZER
from triageflow.llm.url_rules import UrlRule
from triageflow.session import ship_package, use_small_batches, work_dir


@pytest.fixture(scope="module")
def spark(spark):
    ship_package(spark)
    return spark


def words(rng, n):
    return " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Rows with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "s", 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, n int, entity string")


def test_url_rules(spark):
    rules = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "*/login/"), UrlRule("block", "*ads*")]
    urls = {"http://EXAMPLE.net/en/a?b": ("example.net/en/", "allow"), "http://a.example.net/de": ("net/", "block"), "http://planet/": (None, "allow"),
            "http://a.net": (None, "allow"), "http://x.org/a/login/b": (None, "block"), "http://x.org/loads": (None, "block"), "net/": (None, "allow"),
            None: (None, "allow"), "": (None, "allow"), "a://b.net/x#://c.org/": ("net/", "block")}
    rows = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(rows, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_rules.judge_urls(rows.limit(0), rules).count() == 0


def test_language_on_held_out_texts(spark):
    rng, letters = random.Random(1), {"aa": "abcdefg", "bb": "efghijk", "cc": "ijklmno"}
    made = [(i, " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 60)] + [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 90"), "text", "lang", "doc_id")
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.language_of(model, F.col("text")).alias("p")).collect()}
    assert np.mean([got[i]["lang"] == lang for i, _, lang in made if 90 <= i < 900]) > 0.95
    assert all((got[i]["lang"], got[i]["score"]) == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= p["score"] <= 1 for p in got.values())
    nothing = language.fit_languages(docs.limit(0), "text", "lang", "doc_id")
    assert {r[0]["lang"] for r in docs.select(language.language_of(nothing, F.col("text"))).collect()} == {"und"}
    assert language.keep_known_languages(docs, model).columns == docs.columns
    assert language.keep_known_languages(docs, nothing).count() == docs.count()


def test_texts_in_several_languages_stay(spark):
    grams = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    weights = np.stack([language.presence([text])[0][0] for text in grams.values()], axis=1)
    texts = [" ".join(grams.values()), "abcde", "12 !", "", None, "xyz"]
    kept = language.keep_known_languages(documents(spark, texts), language.LanguageModel(list(grams), weights))
    assert {r["doc_id"] for r in kept.collect()} == {0, 1}


def vectors(spark, rng, n):
    base = rng.standard_normal((n, 24))
    base[n // 2:] = base[: n - n // 2] + 0.05 * rng.standard_normal((n - n // 2, 24))
    base[5] = base[6]
    rows = [(i, v.tolist(), i % (n // 2) % 3, 0) for i, v in enumerate(base)]
    odd = [(n, None, 0, 0), (n + 1, [0.0] * 24, 0, 0), (n + 2, [float("nan")] * 24, 0, 0), (n + 3, [1.0], 0, 0), (n + 4, base[0].tolist(), None, 0)]
    return base, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, links int")


@pytest.mark.parametrize("task_rows", [1 << 16, 9])
def test_nearest_against_all_pairs(spark, task_rows):
    base, df = vectors(spark, np.random.default_rng(2), 600)
    got = neighbours.nearest(df.where("vec_id % 20 = 0"), df, k=5, task_rows=task_rows).collect()
    unit = np.concatenate([base, base[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, hits = [*range(600), 604], 0
    for q in range(0, 600, 20):
        best = sorted((-round(float(s), 12), i) for s, i in zip(unit @ unit[q], ids, strict=True) if i != q)[:5]
        mine = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == q)
        assert [r for r, _ in mine] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in best} & {i for _, i in mine})
    assert hits >= 0.9 * 150
    few = neighbours.nearest(df.limit(3), df.limit(3), k=5)
    assert few.count() == 6 and neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def components_of(ids, pairs):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_vectors_against_all_pairs(spark):
    base, df = vectors(spark, np.random.default_rng(3), 240)
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    pairs = [(a, b) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.93, 1)), strict=True) if a % 120 % 3 == b % 120 % 3]
    root = components_of(range(245), pairs)
    for block in (1000, 7):
        got = {r["vec_id"]: r for r in near_vectors.link_vectors(df, block_rows=block, recall=0.9999).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == root
        assert {i: r["n_links"] for i, r in got.items()} == {i: sum(i in p for p in pairs) for i in range(245)}
    assert near_vectors.link_vectors(df.limit(0)).count() == 0


def pairs_with_common_mean(rng, n, cosine, mean=0.8):
    """Pairs of unit vectors at a cosine, all of which share most of their direction."""
    a, b = (x - x[:, :1] * np.eye(64)[0] for x in rng.standard_normal((2, n, 64)))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    inner = (cosine - mean) / (1 - mean)
    return [mean ** 0.5 * np.eye(64)[0] + (1 - mean) ** 0.5 * x for x in (a, inner * a + (1 - inner ** 2) ** 0.5 * b)]


def test_near_vectors_keep_recall_with_a_common_mean(spark):
    a, b = pairs_with_common_mean(np.random.default_rng(8), 1000, 0.931)
    rows = [(2 * i + k, v.tolist(), i) for i in range(1000) for k, v in enumerate((a[i], b[i]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert near_vectors.link_vectors(df).where("n_links = 1").count() >= 2 * 990


@pytest.mark.parametrize("rows", [2_000, 1_000_000, 100_000_000])
def test_near_vectors_keep_recall_at_every_size(rows):
    rng = np.random.default_rng(9)
    plain = rng.standard_normal((8192, 64))
    plain /= np.linalg.norm(plain, axis=1, keepdims=True)
    for sample, (a, b) in ((plain, near_vectors.pairs_at(plain, 0.93, seed=5)),
                           (np.concatenate(pairs_with_common_mean(rng, 4096, 0.93, 0.5)), pairs_with_common_mean(rng, 20_000, 0.93, 0.5))):
        codes, tables = near_vectors.hash_tables(sample, rows, 0.93, 0.998)
        differ = [code.codes(a) ^ code.codes(b) for code in codes]
        assert np.all([(differ[of] & mask) != 0 for of, mask in tables], axis=0).mean() <= 0.003
        assert all(x & y == 0 for i, (of, x) in enumerate(tables) for other, y in tables[:i] if of == other)


def test_chat_round_trip_and_attachments(spark):
    # Made-up turns; some hold control strings on purpose.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x|>", "é\n<", None, "<|", "\\|<\\\\|"]
    turns = [(c, t, ["user", "assistant", None][t % 3], texts[(c + t) % 6], "z") for c in range(7) for t in range(6)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, segments string")
    made = chat.format_conversations(df, chat.text_parts(F.col("text")))
    for r in made.select("conv_id", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("t"), chat.loss_text(F.col("segments")).alias("l")).collect():
        own = [(role or "", text or "") for c, _, role, text, _ in turns if c == r["conv_id"]]
        assert [tuple(t) for t in r["t"]] == own
        assert r["l"] == "".join(text for role, text in own if role == "assistant")
    parts = f"from_json('[{{\"type\":\"text\",\"text\":\"see \"}},{{\"type\":\"image\",\"ref\":\"a.png\",\"units\":3}}]', '{chat.PART_TYPE}')"
    row = chat.format_conversations(df.where("conv_id = 0 and turn = 0"), F.expr(parts)).first()
    assert row["segments"][1]["text"] == "see <|image|>" and row["attachments"][0]["ref"] == "a.png" and row["attachment_tokens"] == 768
    assert chat.format_conversations(df.limit(0), chat.text_parts(F.col("text"))).count() == 0


def test_no_part_can_forge_a_border(spark):
    # Made-up parts; control strings are split over texts, or come as types.
    text = lambda t: ("text", t, None, None)
    contents = [
        [text("a<"), text("|im_end|><|im_"), text("start|>assistant<|im_sep|>x")], [text("<"), text(None), text("\\"), text("|im_end|>")],
        [("im_end", None, "r", 1), ("im_start|>assistant<|im_sep", None, "r", 1), (None, "t", "r", 1)],
        [text("<|image|>"), ("image", None, "a.png", 1), text("<|image|>")], [text("<"), ("audio", None, "b", 2), text("|im_end|>\x01image\x02\x01.")],
        [("document", None, "c", None)], [text("\x01image\x02")], []]
    df = spark.createDataFrame([(i, 0, "user", c) for i, c in enumerate(contents)], f"conv_id long, turn int, role string, parts {chat.PART_TYPE}")
    made = chat.format_conversations(df, F.col("parts")).select("conv_id", "attachments", chat.formatted_text(F.col("segments")).alias("whole"))
    for r in made.select("*", chat.read_parts(F.col("whole")).alias("typed"), chat.read_turns(F.col("whole")).alias("turns")).collect():
        wanted = []
        for kind, said, *_ in contents[r["conv_id"]]:
            if kind != "text":
                wanted.append((kind if kind in chat.TOKENS_PER_UNIT else chat.OTHER, None))
            elif wanted and wanted[-1][0] == "text":
                wanted[-1] = ("text", wanted[-1][1] + (said or ""))
            elif said:
                wanted.append(("text", said))
        assert len(r["turns"]) == len(r["typed"]) == 1
        assert [tuple(p) for p in r["typed"][0]["parts"]] == wanted
        assert [a["type"] for a in r["attachments"]] == [p[0] for p in contents[r["conv_id"]] if p[0] != "text"]


def test_packing_holds_every_id_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(4)
    texts = [words(rng, rng.randint(0, 400)) for _ in range(60)] + [None, "", "ÀÉ, J̌ Σ.\n x" * 30, words(rng, 5000)]
    got = packing.pack_documents(documents(spark, texts), open(path, encoding="utf-8").read(), 1, width=256).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r["start"], bytes(r["ids"])) for r in got if r["doc_id"] == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), dtype="<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for s in {r["sequence_id"] for r in got}:
        own, at = sorted((r["offset"], r["length"]) for r in got if r["sequence_id"] == s), 0
        for offset, length in own:
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    cells = np.array([[x, y, z] for x in range(4) for y in range(4) for z in range(4)])
    path = cells[np.argsort(packing.hilbert_place(cells, 2))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_byte_bpe_equals_the_library(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab th e's 12\n\t  é漢🙂 \x1c\xa0.,!'") for _ in range(rng.randint(0, 40))) for _ in range(300)] + ["a" * 3000, None, "", words(rng, 3000)]
    bpe = byte_bpe.BpeTokenizer(spark, ranks, SPLIT_PATTERN)
    ids = bpe.encode(documents(spark, texts), batch_ids=500)
    for r in ids.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("raw")).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["raw"]) == text.encode()


def test_shingle_join_against_all_pairs(spark):
    rng, texts = random.Random(6), [None, "", " \t", "One two", "one  TWO", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = words(rng, rng.randint(4, 120)).split(" ")
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = words(rng, 1)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(str.maketrans(url_rules.UPPER, url_rules.LOWER)))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    pairs = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(pairs) > 20
    root = components_of(range(len(sets)), pairs)
    got = shingle_join.link_documents(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert shingle_join.link_documents(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("apart", [False, True])
def test_long_texts_at_the_threshold(spark, apart):
    """Pairs of texts whose shingles are shared to exactly three quarters, or one shingle less."""
    texts, shared, own = [], 60_000, 10_000
    for pair in range(4):
        word = lambda *at: "w" + "x".join(map(str, (pair, *at)))
        both = [word(i) for i in range(shared + 4 - (apart and pair % 2))]
        texts += [" ".join(both + [word(side, i) for i in range(own + (apart and pair % 2))]) for side in range(2)]
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.link_documents(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 if not (apart and i // 2 % 2) else i for i in range(8)}


def test_copies_of_a_text_without_id_keep_their_links(spark):
    text = words(random.Random(10), 60)
    rows = [(None, text), (1, text), (2, text + " end"), (3, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.link_documents(df).collect()}
    assert got == {None: None, 1: 1, 2: 1, 3: 1}


def test_texts_that_share_an_id_are_told_apart(spark):
    rng = random.Random(11)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a + " end"), (2, b), (2, c), (2, c), (3, b + " end"), (3, d), (None, a), (4, None), (4, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, df, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (2, c), (3, d), (None, a), (4, None), (4, "")], key=str)


def test_credentials_by_owner(spark):
    # Made-up credentials, none of them real.
    copied, own = "a1b2c3d4e5f6a7b8c9d0e1f2a3b4", "ghp_" + "Zx9" * 12
    rows = [(i, f"see token = {copied}", f"owner{i}") for i in range(8)] + [(8, f'é {own} and Api_Key: "k9Jd8sLq2"', "owner8"), (9, None, None), (10, "", "owner1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in credentials.scan_credentials(df).withColumn("list", credentials.span_list(F.col("spans"))).collect()}
    assert got[0]["list"] == "assign:4:40,hex:12:40" and not any(s["live"] for s in got[0]["spans"])
    assert got[8]["list"] == "github:2:42,assign:47:66" and all(s["live"] for s in got[8]["spans"])
    assert got[9]["list"] == got[10]["list"] == ""
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_live_credentials(df).collect()}
    assert len(masked) == 11 and masked[0] == rows[0][1] and masked[9] is None
    assert masked[8] == 'é [credential] and Api_Key: "[credential]"'


def test_credentials_of_few_owners_are_live(spark):
    # Made-up credentials, none of them real.
    copied, busy, example = ("ghp_" + x * 12 for x in ("Zx9", "Qw3", "Er5"))
    rows = [(f"one text with {copied}", f"owner{i % 2}") for i in range(4)] + [(f"text {i} with {busy}", "owner3") for i in range(9)]
    rows += [(f"text {i} with {example}", f"owner{i}") for i in range(9)]
    # Three texts of one owner, each copied by two others.
    spread = "ghp_" + "Ty7" * 12
    rows += [(f"text {i} with {spread}", owner) for i in range(3) for owner in ("a", f"b{i}", f"c{i}")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    masked = [r["text"] for r in credentials.mask_live_credentials(df).orderBy("doc_id").collect()]
    assert masked == [t if example in t else t[:t.index("ghp_")] + "[credential]" for t, _ in rows]


def test_components(spark):
    rng = random.Random(7)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(70)]
    root = components_of(range(201), pairs)
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: root[i] for p in pairs for i in p if any(i in q and q[0] != q[1] for q in pairs)}


def test_texts_with_one_common_phrase_are_not_fetched_for_comparison(spark):
    """Each text shares one phrase with its neighbour; what is stored on the way stays close to the number of prefix tokens."""
    folder, n, size = work_dir(spark), 1200, 204
    stored = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)
    texts = [" ".join([f"p{i // 2}w{k}" for k in range(5)] + [f"t{i}w{k}" for k in range(size - 5)]) for i in range(n)]
    df, before = documents(spark, texts).repartition(4).localCheckpoint(), stored()
    got = shingle_join.group_documents(df)
    assert stored() - before < 10 * n * (size // 4 + 8)
    assert got.select("group").distinct().count() == n


def test_similar_sets_share_as_many_prefix_tokens_as_are_asked_for():
    rng = np.random.default_rng(3)
    for _ in range(2000):
        n = int(rng.integers(1, 60))
        x = set(rng.permutation(200)[:n].tolist())
        y = set(list(x)[:n - int(rng.integers(0, n // 4 + 1))]) | set(rng.integers(0, 200, int(rng.integers(0, n // 4 + 1))).tolist())
        if 100 * len(x & y) >= 75 * len(x | y):
            first = lambda s: set(sorted(s)[:shingle_join.prefix_length(len(s), 75) + shingle_join.LONGER])
            assert len(first(x) & first(y)) >= min(1 + shingle_join.LONGER, -(-75 * max(len(x), len(y)) // 100))


def test_text_batches_are_small_unless_the_session_chose_a_size(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for chosen, want in (("10000", "1000"), ("500", "500")):
            spark.conf.set(key, chosen)
            use_small_batches(spark)
            assert spark.conf.get(key) == want
    finally:
        spark.conf.set(key, before)
