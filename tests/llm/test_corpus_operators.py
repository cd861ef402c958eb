"""Corpus operators against brute-force versions, on small tables made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (
    byte_repeats,
    decontaminate,
    html_wrappers,
    quality_rules,
    source_mix,
    token_counts,
    token_files,
    toxicity,
    word_repeats,
)
from tessera.llm.repeated_keys import keep_rows, row_key
from tessera.operators.key_filter import possible_rows
from tessera.sources.tables import Workspace

SCHEMA = "doc_id bigint, text string, lang string, source string, row_key string, hits string, size int"


def make_texts() -> list[str | None]:
    """Invented texts: copies, near copies, a shared passage, a very long text, empty and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts: list[str | None] = [None, "", "  \n\t ", "one two", "One  TWO", "\x1c odd\xa0space \x85 here"]
    base = [rng.choice(words) for _ in range(150)]
    texts += [" ".join(base)] * 3
    for _ in range(14):
        copy = list(base)
        for _ in range(rng.randint(1, 7)):
            copy[rng.randrange(150)] = rng.choice(words)
        texts.append(" ".join(copy))
    for _ in range(12):
        own = [rng.choice(words) for _ in range(rng.randint(20, 90))]
        texts.append(" ".join(own[:10]) + ("\n" + passage + "\n" if rng.random() < 0.6 else " ") + " ".join(own[10:]))
    texts.append(" ".join(rng.choice(words) for _ in range(20_000)))
    texts.append("la " * 300)
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    langs, sources = ["en", None], ["a", "b", None]
    texts = make_texts()
    return [(i, t, langs[i % 2], sources[i % 3], "clash", None, 1) for i, t in enumerate(texts)] + [
        (3, "one two", "en", "a", "clash", None, 1)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def results(frame) -> dict[int, tuple]:
    return {row[0]: tuple(row)[1:] for row in frame.collect()}


def test_difference_cover_reaches_every_distance():
    gaps = {(a - b) % word_repeats.PERIOD for a in word_repeats.COVER for b in word_repeats.COVER}
    assert gaps == set(range(word_repeats.PERIOD))


def test_repeated_word_passages(docs, rows, empty):
    windows = Counter(tuple(split(r[1])[i : i + 35]) for r in rows for i in range(len(split(r[1])) - 34))
    got = results(word_repeats.remove_repeated_passages(docs))
    for row in rows:
        words = split(row[1])
        gone = set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert got[row[0]] == (len(words), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode())
    assert word_repeats.remove_repeated_passages(empty).count() == 0


def test_repeated_bytes_keep_their_first_place(spark, docs, rows, empty):
    seen: set[bytes] = set()
    got = results(byte_repeats.remove_earlier_bytes(docs, Workspace(spark)))
    for row in rows[:-1]:
        data = (row[1] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            piece = data[i : i + 100]
            if piece in seen:
                gone[i : i + 100] = True
            seen.add(piece)
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        assert (got[row[0]][0], got[row[0]][1], bytes(got[row[0]][4])) == (len(data), gone.sum(), kept)
    assert byte_repeats.remove_earlier_bytes(empty, Workspace(spark)).count() == 0


def test_repeated_rows_keep_their_bytes(spark):
    # Invented texts: each row comes three times, and the second text holds part of the first.
    rng = random.Random(8)
    first, own = ("".join(rng.choice("abcdefgh ") for _ in range(600)) for _ in range(2))
    rows = [(1, first), (2, own[:300] + first[150:450] + own[300:])] * 3
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = byte_repeats.remove_earlier_bytes(frame, Workspace(spark)).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == [(1, first)] * 3 + [(2, own)] * 3


def test_maximal_repeats_list_all_occurrences():
    rng = random.Random(2)
    for _ in range(100):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randint(3, 40)))
        size = len(text)
        data = np.frombuffer(text, dtype=np.uint8)
        order, common = byte_repeats.sort_suffixes(data, np.arange(size), np.full(size, size))
        before = np.where(order > 0, data[np.maximum(order - 1, 0)].astype(int), -1)
        got = {
            (text[order[a] : order[a] + length], tuple(sorted(order[a:b].tolist())))
            for a, b, length in byte_repeats.maximal_repeats(common, before, least=2)
        }
        expected = set()
        for piece in {text[i:j] for i in range(size) for j in range(i + 2, size + 1)}:
            at = [i for i in range(size - len(piece) + 1) if text.startswith(piece, i)]
            left = {text[i - 1] if i else -1 for i in at}
            right = {text[i + len(piece)] if i + len(piece) < size else -1 - i for i in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                expected.add((piece, tuple(at)))
        assert got == expected


def test_possible_rows_keep_all_wanted(spark):
    frame = spark.range(20_000).selectExpr("xxhash64(id) AS key", "id")
    wanted = frame.filter("id % 40 = 0").select("key")
    left = {row.id for row in possible_rows(frame, "key", wanted).collect()}
    assert set(range(0, 20_000, 40)) <= left
    assert len(left) < 2_500
    assert possible_rows(frame, "key", wanted.limit(0)).count() == 0


def test_rows_kept_once_move_once(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (2, "other"), (None, None), (None, None)], "doc_id long, text string")
    kept = docs.select(row_key())
    once = keep_rows(docs, kept.hint("merge"), once=True)
    assert sorted(once.collect(), key=str) == sorted({tuple(row) for row in docs.collect()}, key=str)
    plan = once._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 2


def test_one_document_stays_of_each_group(spark):
    # Invented texts: repeated rows, two texts under one id, and a group without any id.
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (1, a), (1, a + " end"), (2, a), (1, b), (3, b), (None, c), (None, c + " end"), (None, c)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()
    assert sorted((str(r.doc_id), r.text[0]) for r in kept) == [("1", "a"), ("1", "b"), ("None", "c")]


def test_benchmark_passages(spark, docs, rows, empty):
    long_text = rows[6][1].split()
    items = [
        (7, " ".join(long_text[20:45]).upper().replace("É", "é")),
        (12, rows[-3][1][:200]),
        (None, "one, TWO"),
        (5, None),
        (5, "  "),
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict[tuple, set] = {}
    for item, text in items:
        found = words(text)
        length = min(10, len(found))
        for i in range(len(found) - length + 1) if length else ():
            windows.setdefault(tuple(found[i : i + length]), set()).add("" if item is None else str(item))
    got = {r.doc_id: r for r in decontaminate.find_benchmark_text(docs, benchmark).collect()}
    for row in rows:
        found, hit, names = words(row[1]), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(found) - length + 1):
                if tuple(found[i : i + length]) in windows:
                    hit.update(range(i, i + length))
                    names |= windows[tuple(found[i : i + length])]
        spans = got[row[0]].hits
        assert {i for a, b in zip(spans[::2], spans[1::2]) for i in range(a, b)} == hit
        assert (got[row[0]].n_words, got[row[0]]["items"]) == (len(found), sorted(names))
    assert decontaminate.find_benchmark_text(empty, benchmark).count() == 0


def test_token_files_round_trip(docs, rows, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = Workspace(docs.sparkSession).path("tokens", "test")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, folder, path)
    stored = sorted(token_files.read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    start = 0
    for row, expected in zip(stored, sorted(rows, key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = tokenizer.encode(expected[1] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (expected[0], start, ids)
        start += len(ids)
    assert token_files.corpus_token_files(empty).count() == 0


def test_token_counts_of_chunked_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter, tokenizer, rng = token_counts.TokenCounter(path), Tokenizer.from_file(path), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "word", "'s", "1", ".", "é", "\xa0", "\x1c", "<|endoftext|>", "日"]
    texts = ["".join(rng.choice(parts) for _ in range(60)) for _ in range(300)] + ["x" * 500, ""]
    expected = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    assert counter.count_all(texts) == expected
    assert [counter.count_huge(text, 40, 6) for text in texts] == expected


def test_token_counts_of_odd_rows(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = results(token_counts.count_tokens(docs, path))
    for row in rows:
        text = row[1] or ""
        assert got[row[0]] == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(empty, path).count() == 0


def test_apportionment_follows_highest_quotients():
    rng = random.Random(3)
    for _ in range(50):
        votes = np.array([rng.randint(0, 50) for _ in range(rng.randint(1, 6))], dtype=float)
        seats = rng.randint(0, 30)
        held = np.zeros(len(votes), dtype=int)
        for _ in range(seats if votes.sum() else 0):
            held[np.argmax(votes / (2 * held + 1))] += 1
        assert source_mix.apportion(votes, seats).tolist() == held.tolist()


def test_mix_meets_targets(spark, docs, rows, empty):
    got = source_mix.mix_sources(docs, Workspace(spark)).collect()
    assert len(got) == len(rows)
    assert all(r.taken <= 2 * r.size and r.copies <= 2 for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= source_mix.BLOCK_WORDS
    again = source_mix.mix_sources(docs.repartition(5), Workspace(spark)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert source_mix.mix_sources(empty, Workspace(spark)).count() == 0


def test_quality_statistics_and_verdicts(spark, docs, rows, empty):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs, Workspace(spark)).collect()}
    for row in rows:
        text, words, judged = row[1] or "", split(row[1]), got[row[0]]
        lines = [line for line in text.split("\n") if split(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert judged.n_words == len(words) and judged.word_chars == sum(len(w.decode()) for w in words)
        assert judged.n_dup_lines == len(lines) - len(set(lines)) and judged.n_repeat_words == len(repeated)
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert judged.base_failed == failed and not (failed and judged.kept)
    assert quality_rules.judge_documents(empty, Workspace(spark)).count() == 0


def test_quality_rejects_symbol_junk(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    clean = [" ".join(rng.choice(words) for _ in range(rng.randint(40, 200))) for _ in range(80)]
    junk = [" ".join(rng.choice(words) + "$$$" for _ in range(80)) for _ in range(8)]
    frame = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(clean + junk)], SCHEMA.rsplit(", ", 3)[0])
    kept = {r.doc_id for r in quality_rules.judge_documents(frame, Workspace(spark)).filter("kept").collect()}
    assert kept == set(range(80))


def test_toxicity_on_held_out_texts(spark, empty):
    # Invented words stand for insults here.
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    insults = ["zorkolian" + end for end in ("a", "e", "i", "o")] + ["vrump", "quazzle", "jixit", "wobnok"]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(60)]
        if i % 8 == 0:
            for _ in range(5):
                text.insert(rng.randrange(60), rng.choice(insults))
        rows.append((i, " ".join(text), int(i % 8 == 0)))
    frame = spark.createDataFrame(rows + [(600, None, None), (601, "", None)], "doc_id bigint, text string, toxic int")
    scores = results(toxicity.score_toxicity(frame.select("doc_id", "text"), frame.filter("doc_id < 400")))
    held_out = [(scores[i][0] >= toxicity.THRESHOLD, bool(toxic)) for i, _, toxic in rows[400:]]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert scores[600] == scores[601] and scores[600][0] < 0.5
    unlabelled = toxicity.score_toxicity(frame.select("doc_id", "text"), frame.filter("false"))
    assert unlabelled.count() == 602 and toxicity.score_toxicity(empty, frame).count() == 0


def test_articles_without_page_furniture(spark):
    # Invented pages of two hosts, one that marks its articles and one that does not.
    marked = "<body><nav><a href=/>Home</a></nav><article><h1>T{0}</h1><p>Some&nbsp;<b>bold</b>\n text {0}<p>&lt;x&gt;"
    marked += "</article><div class='comments'><p>me too</p></div><footer>&copy; us</footer></body>"
    plain = "<div id=cookie-notice>We use</div><div><h2>N{0}</h2><p>Body {0}</p></div><form>q<input></form>"
    rows = [(i, f"https://{'ab'[i % 2]}.example.org/{i}", (marked, plain)[i % 2].format(i)) for i in range(8)]
    rows += [(8, None, None), (9, "https://a.example.org/9", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in html_wrappers.extract_articles(pages).collect()}
    for i in range(8):
        assert got[i] == (f"T{i}\nSome bold text {i}\n<x>", f"N{i}\nBody {i}")[i % 2]
    assert got[8] == "" and got[9] == ""
    assert html_wrappers.extract_articles(pages.filter("false")).count() == 0


def test_articles_of_a_host_with_two_layouts(spark):
    # Invented pages: only the first layout marks its articles.
    layouts = ("<nav>Menu</nav><p>Aside</p><article><p>Marked {0}</p></article>", "<nav>Menu</nav><div><p>Plain {0}</p></div>")
    rows = [(i, "https://a.example.org/", layouts[i % 2].format(i)) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in html_wrappers.extract_articles(pages).collect()}
    assert got == {i: f"{('Marked', 'Plain')[i % 2]} {i}" for i in range(6)}


def test_articles_inside_labelled_layouts(spark):
    # Invented pages: labels of the layout say "sidebar" and "header"; a form encloses the last one.
    article = "<article><p>A long enough article {0}</p><div class=comments><article>Me too</article></div></article>"
    around = ("<div class='layout has-sidebar'>{}<div class=sidebar>More</div></div>", "<div class=header-fixed>{}</div>", "{}")
    rows = [(i, "https://a.example.org/", around[i % 3].replace("{}", article.format(i))) for i in range(9)]
    rows += [(9, "https://b.example.org/", "<form><div>Whole page 9</div><div class=ad>Buy</div></form>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in html_wrappers.extract_articles(pages).collect()}
    assert got == {i: f"A long enough article {i}" for i in range(9)} | {9: "Whole page 9"}


def test_wrapper_generalises_two_pages():
    wrapper = html_wrappers.Wrapper.of_page("<div><h1>A</h1><p>x</p><p>y</p></div>")
    wrapper.align(html_wrappers.Wrapper.of_page("<div><h1>A</h1><h2>s</h2><p>z</p></div>"))
    assert wrapper.expression() == '<div>(<h1>("A") <h2>("s")? <p>(#)+)'
