"""Each text operator against a plain version, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from campus_analytics.llm import chat, impact_search, language, mixing, near_copies, packing, quality, repeats, token_counts, url_filter

DOCS = "doc_id long, text string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Odd texts: null, empty, blank, repeated, control characters, one long word, and a long text.
ODD = [None, "", " \n\t ", "a", "a", "x\x1cy it's   <|endoftext|> İ é", "z" * 5000, "word " * 9000, "\n\nA b.\n\nA b.\r\nA b."]


def documents(spark, texts, source="s"):
    """Rows with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(k, t, source, "mine") for k, t in enumerate(texts)], DOCS)


def prose(seed: int, n: int = 150) -> list[str]:
    rng = random.Random(seed)
    bases = [[rng.choice(["ab", "cd", "éf", "gh", "ij.", "kl", "mn\n"]) + rng.choice("opqrstuvw") for _ in range(rng.randint(3, 90))] for _ in range(15)]
    out = []
    for _ in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice("XYZ")
        out.append(" ".join(words + bases[0][: rng.choice([0, 0, 9])]))
    return out


def test_token_counts_match_all_segmentations(spark):
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.0, "ab": -3.0, "▁ab": -4.5, "ba": -2.2, "bab": -3.1}

    def best(word: str) -> int:
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            spelled = len(word[end - 1].encode())
            ways = [(table[end - 1][0] + spelled * (min(pieces.values()) - 10), -table[end - 1][1] - spelled)]
            ways += [(table[k][0] + pieces[word[k:end]], -table[k][1] - 1) for k in range(end) if word[k:end] in pieces]
            score, n = max(ways)
            table.append((score, -n))
        return table[-1][1]

    texts = ["abab ba é", "aaaabbb babab", None, "", "ab\x0bab"]
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(documents(spark, texts), pieces=pieces).collect()}
    assert got == {k: (len(w := WORD.findall(t or "")), sum(best("▁" + x) for x in w)) for k, t in enumerate(texts)}


def test_chats_read_back(spark):
    hostile = r"\### Assistant: </turn> &lt; <turn user> ok"  # made up: looks like the template's marks
    rows = [(1, 1, "assistant", hostile), (1, 0, "user", hostile), (1, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", "é"), (2, 0, "assistant", "é")]
    out = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    turns = {1: [("", ""), ("user", hostile), ("assistant", hostile)], 2: [("assistant", ""), ("assistant", "é"), ("assistant", "é")]}
    for key, said in turns.items():
        learned = "".join(t for role, t in said if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in said).encode()).hexdigest()
        assert (out[key].n_turns, out[key].turns_sha256, out[key].loss_chars) == (len(said), digest, len(learned))
        assert out[key].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <image/>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), (None, "end", None, None)]
    row = chat.format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert row.formatted == "<turn user>see &lt;image/&gt;<image/><audio/>end</turn>" and row.loss_spans == []
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25)]


def test_quality_measures_and_verdicts(spark):
    texts = ODD + prose(3) + ["a | b " * 100]
    measures = (quality.n_words, quality.word_chars, quality.n_symbols, quality.n_dup_lines, quality.n_repeat_words)
    for row in quality.judge_quality(documents(spark, texts), report=measures, sample=1.0).collect():
        text = row.text or ""
        words, seen, lines, again = WORD.findall(text), set(), 0, set()
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        for line in text.split("\n"):
            lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        for k in range(len(words) - 2):
            again |= {k, k + 1, k + 2} if windows[tuple(words[k : k + 3])] > 1 else set()
        symbols, capitals, letters = (len(re.findall(p, text)) for p in (r"[#*$%&|<>]", "[A-Z]", "[A-Za-z]"))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), symbols, lines, len(again))
        n = len(words)
        assert row.kept == (n >= 50 and 2 * len(again) <= n and 100 * symbols <= 30 * n and 100 * capitals <= 40 * letters and 4 * lines <= n)


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.normal(size=6)]) for k in range(300)] + [(300 + k, [0.5] * 6) for k in range(30)]
    rows += [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", impact_search.quantise(impact_search.F.col("embedding")).alias("vector"))
    got = sorted(tuple(r) for r in impact_search.top_k(table, table.where("id % 20 = 0"), 5).collect())
    whole = {k: np.floor(np.array(v) * 1024).astype(int) for k, v in rows[:330]}
    want = []
    for q in range(0, 330, 20):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert got == sorted(want)


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ODD + prose(4) + ["a<. b>! c's. ΑΣ ͅ"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents(spark, texts), size=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in sorted(pieces[k], key=lambda p: p.start)), "<u4").tolist() == ids
        assert {p.doc_tokens for p in pieces[k]} == {len(ids)}
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_aliases_inherit_verdicts(spark):
    urls = ["https://www.a.org/x?utm_source=f", "http://a.org/x/", "http://b.net/", "http://c.com/1", "http://d.com/1", "HTTP://X.example.net/en/a", "nothing", None]
    pages = spark.createDataFrame([(k, u, '<link rel="canonical" href="http://b.net/">' if k in (0, 3) else None) for k, u in enumerate(urls)], "page_id long, url string, html string")
    more = spark.createDataFrame([("http://c.com/1", "http://e.org/fr/")], "a string, b string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.page_aliases(pages)).collect()}
    assert got == {0: ("www.a.org", None, "block"), 1: ("a.org", None, "block"), 2: ("b.net", "net/", "block"), 3: ("c.com", None, "block"), 4: ("d.com", None, "allow"),
                   5: ("x.example.net", "example.net/en/", "allow"), 6: ("", None, "allow"), 7: ("", None, "allow")}
    # An allowed alias wins over a blocked one.
    allowed = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.page_aliases(pages).union(more)).collect()}
    assert allowed[3] == allowed[0] == "allow" and allowed[2] == "block"


def test_relative_links_count_from_their_page(spark):
    page = "http://a.org/x/y.htm?q=1#top"
    links = ["/about", "//b.net/z", "z?k=/../", "../z", "./", "../../..", "/u/./v/..", "?p=2", "#end", "https://c.com/../w", "mailto:x", ""]
    rows = spark.createDataFrame([(k, link) for k, link in enumerate(links)], "k long, link string")
    got = [r.full for r in rows.select("k", url_filter.resolve_link(F.col("link"), F.lit(page)).alias("full")).orderBy("k").collect()]
    assert got == [*(urljoin(page, link) for link in links[:10]), None, None]


def test_equal_relative_links_join_no_hosts(spark):
    link = '<link rel="canonical" href="/about">'
    rows = [("http://a.net/1", link), ("http://b.com/1", link), ("http://b.com/about", None), ("http://c.com/1", '<base href="http://a.net/"><meta http-equiv="refresh" content="0; url=about">')]
    pages = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "page_id long, url string, html string")
    edges = {tuple(r) for r in url_filter.page_aliases(pages).collect()}
    assert {("http://a.net/1", "http://a.net/about"), ("http://b.com/1", "http://b.com/about"), ("http://c.com/1", "http://a.net/about")} <= edges
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.page_aliases(pages)).collect()}
    assert got == {0: "block", 1: "allow", 2: "allow", 3: "block"}


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"one": ["ka", "to", "mi", "ra"], "two": ["sch", "ein", "lu", "gen"]}
    rows = [(k, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang) for k in range(200) for lang in [rng.choice(list(syllables))]]
    docs = spark.createDataFrame([*rows, (900, None, "one"), (901, "12 !", None), (902, "ß" * 700, None)], "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.learn_samples(docs.where(~language.held_out()))).withColumn("held_out", language.held_out()).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900) and any(r.held_out for r in found)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (900, 901)} == {900: "und", 901: "und"}
    assert all(0 <= r.score <= 1 for r in found)


def test_automaton_holds_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 0, 2, 1, 2]
    table, whole = language.suffix_automaton(np.array(text), 3), "".join(map(str, text))
    for n in range(1, 5):
        for code in np.ndindex(*[3] * n):
            state = 0
            for symbol in code:
                state = table[state, symbol] if state >= 0 else -1
            assert (state >= 0) == ("".join(map(str, code)) in whole)


def assert_repeats_cut(spark, texts: list[str | None], length: int) -> None:
    counts = Counter(d[k : k + length] for t in texts for d in [(t or "").encode()] for k in range(len(d) - length + 1))
    for row in repeats.remove_repeats(documents(spark, texts), length=length).collect():
        data = (texts[row.doc_id] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            gone[k : k + length] |= counts[data[k : k + length]] > 1
        assert bytes(row.kept_bytes) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert row.n_bytes == len(data) and sum(b - a for a, b in row.removed) == gone.sum()


@pytest.mark.parametrize("crowd", [5_000, 1])
def test_repeated_passages_are_cut_exactly(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "ANCHOR_SEGMENTS", crowd)
    rng = random.Random(6)
    shared = ["".join(rng.choice("abcdé \n") for _ in range(150)) for _ in range(4)]
    texts = [None, "", "a" * 300, "b" * 59]
    for _ in range(60):
        text = ""
        for _ in range(rng.randint(1, 5)):
            part = rng.choice([*shared, "".join(rng.choice("abcdé \n") for _ in range(80))])
            text += part[rng.randint(0, 60) :]
        texts.append(text)
    texts += texts[:9]
    assert_repeats_cut(spark, texts, 60)


@pytest.mark.parametrize("crowd", [5_000, 1])
def test_shared_passages_under_the_length_stay(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "ANCHOR_SEGMENTS", crowd)
    rng = random.Random(11)

    def letters(n: int) -> str:
        return "".join(rng.choices("abcdefgh ", k=n))

    texts = []
    for n in (48, 60, 100, 150, 199, 200, 230):
        ending, phrase, opening = letters(n), letters(n), letters(n)
        for _ in range(4):
            texts += [letters(300) + ending, letters(rng.randint(0, 250)) + phrase + letters(rng.randint(0, 250)), opening + letters(300)]
    assert_repeats_cut(spark, texts, 200)


def test_a_common_line_is_compared_in_many_groups(spark, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(repeats, "ANCHOR_SEGMENTS", 100, raising=False)
    line, sizes, compare = "".join(rng.choices("abcdefgh ", k=110)), [], repeats._compare

    def counted(parts, length):
        sizes.extend(r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect())
        return compare(parts, length)

    monkeypatch.setattr(repeats, "_compare", counted)
    texts = ["".join(rng.choices("abcdefgh ", k=200)) + line + "".join(rng.choices("abcdefgh ", k=200)) for _ in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_repeats_cut(spark, texts, 200)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) > 100 and max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize(("width", "percent", "limit"), [(3, 90, 2 << 20), (2, 60, 300)])
def test_near_copies_lose_no_link(spark, monkeypatch, width, percent, limit):
    monkeypatch.setattr(near_copies, "FAMILY_SHINGLES", limit)
    texts = [*ODD[:6], *prose(8, 250)]
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    got = near_copies.near_copies(documents(spark, texts), width=width, percent=percent).collect()
    assert sorted(map(tuple, got)) == [(k, len(s), label[k]) for k, s in enumerate(sets)]


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(k, rng.choice(["a", "a", "a", "b", None]), rng.randint(0, 300)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = mixing.weighted_targets(sizes, (1, 9, 2), 3)
    assert list(targets) == ["a", "b", None] and targets["b"] == 3 * sizes["b"] and abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    first, second = (sorted(map(tuple, mixing.mix(docs, {"source": targets}).select("doc_id", "size", "source", "_copies").collect())) for _ in range(2))
    assert first == second and len(first) == len(rows) and all(0 <= r[3] <= 3 for r in first)
    for source, target in targets.items():
        assert abs(sum(r[1] * r[3] for r in first if r[2] == source) - target) <= 300


def test_mix_meets_targets_close_to_the_limit(spark):
    ratios = {"a": 2.2, "b": 2.6, "c": 2.9, "d": 2.999, "e": 3.0, "f": 0.3, "g": 0.0}
    docs = spark.createDataFrame([(k, s, 1 + k % 50) for k, s in enumerate(sorted(ratios) * 400)], "doc_id long, source string, size long")
    sizes = {r.source: r.n for r in docs.groupBy("source").agg({"size": "sum"}).toDF("source", "n").collect()}
    taken = Counter()
    for row in mixing.mix(docs, {"source": {s: x * sizes[s] for s, x in ratios.items()}}).collect():
        taken[row.source] += row["size"] * row["_copies"]
    assert all(abs(taken[s] - x * sizes[s]) <= 50 for s, x in ratios.items())


def test_rates_meet_targets_of_two_columns_or_fail(spark):
    rng = random.Random(4)
    cells = [(a, b, rng.randint(1, 10**6)) for a in "abcd" for b in ["x", "y", None]]
    wanted = {(a, b): min(np.exp(m + n), 3.0) for a, m in zip("abcd", (-1.0, 0.2, 0.9, 1.05)) for b, n in (("x", 0.0), ("y", 0.4), (None, -0.8))}
    targets = {"source": Counter(), "lang": Counter()}
    for a, b, size in cells:
        targets["source"][a] += size * wanted[a, b]
        targets["lang"][b] += size * wanted[a, b]
    frame = spark.createDataFrame(cells, "source string, lang string, size long")
    rates = mixing.balance_rates(frame, targets, 3)
    for a, b, _ in cells:
        assert min(np.exp(rates["source"][a] + rates["lang"][b]), 3) == pytest.approx(wanted[a, b], rel=1e-5)
    with pytest.raises(ValueError, match="targets"):
        mixing.balance_rates(frame, {"source": {a: 4.0 * 10**6 for a in "abcd"}}, 3)


def test_language_samples_are_the_least_hash_of_each_part(spark):
    texts = prose(7, 60)
    docs = spark.createDataFrame([(t, "ab"[k % 2]) for k, t in enumerate(texts)] + [(texts[0], "a"), (None, "a"), (" ", "b"), ("x", None)], "text string, lang string")
    least = {}
    for r in docs.where("lang IS NOT NULL AND length(trim(text)) > 0").selectExpr("lang", "text", "xxhash64(text) AS h").collect():
        part = (r.lang, r.h % 4)
        least[part] = min(least.get(part, (r.h, r.text)), (r.h, r.text))
    wanted = {lang: " ".join(t[:9] for _, t in sorted(v for (own, _), v in least.items() if own == lang)) for lang in "ab"}
    assert language.learn_samples(docs, texts=4, chars=9) == wanted


def test_mix_keeps_columns_with_names_of_its_own(spark):
    docs = spark.createDataFrame([(k, "a", 5, f"r{k}", f"p{k}", "old") for k in range(40)], "doc_id long, source string, size long, _rate string, _part string, _copies string")
    mixed = mixing.mix(docs, {"source": {"a": 400.0}}).collect()
    assert sorted((r["doc_id"], r["_rate"], r["_part"], r["_copies"]) for r in mixed) == [(k, f"r{k}", f"p{k}", 2) for k in range(40)]


def test_rates_come_from_newton_steps(spark, monkeypatch):
    cells = spark.createDataFrame([("a", 100_000), ("b", 5_000), (None, 70_000)], "source string, size long")
    targets = {"source": {"a": 2_000.0, "b": 14_500.0, None: 70_700.0}}
    rates = mixing.balance_rates(cells, targets, 3)["source"]
    assert [np.exp(rates[s]) for s in ("a", "b", None)] == pytest.approx([0.02, 2.9, 1.01], rel=1e-6)
    monkeypatch.setattr(mixing, "newton_step", lambda rows, columns, curvature, gap: 0 * gap)
    with pytest.raises(ValueError, match="targets"):
        mixing.balance_rates(cells, targets, 3)


def test_newton_step_solves_sparse_systems():
    rng = np.random.default_rng(5)
    factor = rng.normal(size=(8, 8))
    matrix = factor @ factor.T + np.eye(8)
    matrix[7], matrix[:, 7] = 0, 0
    rows, columns = np.nonzero(matrix)
    right = rng.normal(size=8)
    step = mixing.newton_step(rows, columns, matrix[rows, columns], right)
    assert step[7] == 0 and matrix[:7] @ step == pytest.approx(right[:7], abs=1e-6)


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, [])
    vectors = spark.createDataFrame([], "id long, vector array<bigint>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        token_counts.count_tokens(docs, pieces={"a": -1.0}),
        chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
        impact_search.top_k(vectors, vectors),
        url_filter.judge_urls(pages, url_filter.page_aliases(pages)),
        language.identify_language(docs, language.learn_samples(docs, lang="source")),
    ]
    assert [r.count() for r in results] == [0] * 5


def test_bytes_that_are_no_text(spark):
    """Made-up rows: two texts share 60 bytes, broken characters among them."""
    shared = b"\xff\xc3 ein lu gen" + b"".join(b"%02d" % k for k in range(24))
    texts = [b"a" + shared + b"x", b"b" + shared + b"\xe2", b"\xff\xfe"]
    docs = spark.createDataFrame([(k, bytearray(t)) for k, t in enumerate(texts)], "doc_id long, raw binary").select("doc_id", F.expr("CAST(raw AS STRING)").alias("text"))
    left = {r.doc_id: bytes(r.kept_bytes) for r in repeats.remove_repeats(docs, length=60).select("doc_id", "kept_bytes").collect()}
    assert left == {0: b"ax", 1: b"b\xe2", 2: b"\xff\xfe"}
    found = language.identify_language(docs, {"one": "ka to mi ra", "two": "schein lu gen"}, columns=["doc_id"]).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "two", 1: "two", 2: "und"}


def test_table_of_document_counts_grows_with_the_texts():
    bits = [near_copies.cell_bits(size) for size in (0, 100 << 20, 1 << 30, 4 << 30, 1 << 40)]
    assert bits == [22, 22, 25, 26, 26]


def test_document_counts_are_summed_in_one_go(spark):
    """The jobs that sum the tasks' document counts don't grow with the partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cells = np.zeros(near_copies.ROW_CELLS, np.uint16)
    cells[5] = 3
    described = session.createDataFrame([(r, bytearray(zlib.compress(cells.tobytes()))) for r in range(32) for _ in range(5)], "row int, bits binary")
    spark.sparkContext.setJobGroup("document counts", "")
    counts = near_copies._counts(described, 21)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("document counts")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert np.flatnonzero(counts).tolist() == [5 + r * near_copies.ROW_CELLS for r in range(32)]
    assert set(counts[counts > 0]) == {int(8 * np.log2(16))}
    assert len(jobs) <= 3
