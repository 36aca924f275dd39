"""The corpus operators on small made-up texts, against brute force where the
result is exact. Every table holds nulls, empty and repeated texts, and columns
whose names clash with those of the results."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopvault.llm import chat, decontamination, extraction, language, packing, quality_model, quality_rules, repeats, sharding, similar

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, spans int, shard string"
rnd = random.Random(3)
VOCABULARY = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(rnd.choices(VOCABULARY, k=n))


BASE, PASSAGE = prose(120), prose(30)
TEXTS = [
    None, "", " \n\t ", "one", "One two", BASE, BASE, BASE.replace(BASE.split()[60], "edit", 1), BASE.upper(), "é ß 漢字 " * 3,
    prose(50) + " " + PASSAGE + " " + prose(40), PASSAGE + ". " + prose(20), "ab " * 200, prose(3000), *(prose(rnd.randint(1, 90)) for _ in range(20)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x", 1, "s") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_gapless_and_versioned(spark, documents, nothing, scratch_dir):
    path = f"{scratch_dir}/map"
    rows = sharding.shard_records(documents, path, shards=4, slots=64).collect()
    assert len(rows) == len(TEXTS) and {r.map_version for r in rows} == {1}
    for shard in {r.shard for r in rows}:
        places = sorted(r.position for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    again = sharding.shard_records(documents, path, shards=4, slots=64).collect()
    assert {(r.doc_id, r.shard) for r in again} == {(r.doc_id, r.shard) for r in rows} and {r.map_version for r in again} == {2}
    assert sharding.shard_records(nothing, f"{scratch_dir}/none", 4, 64).count() == 0


def test_rebalancing_evens_loads():
    loads = {slot: (slot * 7919) % 101 + 1 for slot in range(512)}
    shards = sharding.rebalanced(loads, [0] * 512, 8)
    totals = [sum(load for slot, load in loads.items() if shards[slot] == k) for k in range(8)]
    assert max(totals) - min(totals) <= 2


def test_benchmark_spans_match_brute_force(spark, documents, nothing):
    items = [(1, PASSAGE), (2, "Two"), (3, None), (4, ""), (5, BASE[40:200]), (6, "ab ab ab ab ab ab ab ab ab ab ab")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(decontamination.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(len(found) - min(10, len(found)) + 1 if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    got = {r.doc_id: r for r in decontamination.benchmark_hits(documents, benchmark).withColumn("n", decontamination.covered_words(F.col("spans"))).collect()}
    for doc, text in enumerate(TEXTS):
        found, hit, hits = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    hits |= windows[tuple(found[i : i + size])]
        assert (got[doc].n_words, got[doc].n, set(got[doc]["items"])) == (len(found), len(hit), hits), doc
    assert decontamination.benchmark_hits(documents, benchmark.limit(0)).where(F.size("spans") > 0).count() == 0
    assert decontamination.benchmark_hits(nothing, benchmark).count() == 0


def test_similar_documents_match_brute_force(documents, nothing):
    sets = []
    for text in TEXTS:
        found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets.append({tuple(found[i : i + 3]) for i in range(max(1, len(found) - 2))} if found else set())
    component = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 90 * len(one | two):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component) for r in similar.similar_documents(documents, 3, 90).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert similar.similar_documents(nothing).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_linked_sets_have_a_mark_in_common(percent):
    draw, linked = np.random.default_rng(percent), 0
    for _ in range(700):
        one = np.unique(draw.integers(0, 2**64, int(2 ** draw.uniform(1, 10)), dtype=np.uint64))
        most = len(one) * (100 - percent) // 100 + 1
        fresh = draw.integers(0, 2**64, draw.integers(0, 2 * most), dtype=np.uint64)
        two = np.unique(np.concatenate([draw.permutation(one)[draw.integers(0, most) :], fresh]))
        both, either = len(np.intersect1d(one, two)), len(np.union1d(one, two))
        if both < either and 100 * both >= percent * either:
            linked += 1
            holders, marks = similar.range_marks(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)]), percent)
            assert len(np.intersect1d(marks[holders == 0], marks[holders == 1])), (len(one), len(two), both)
    assert linked > 100


def test_repeats_match_brute_force(documents, nothing):
    length = 60
    data = [(text or "").encode() for text in TEXTS]
    seen = {}
    for doc, text in enumerate(data):
        for at in range(len(text) - length + 1):
            seen.setdefault(text[at : at + length], []).append((doc, at))
    covered = {(doc, at + i) for places in seen.values() if len(places) > 1 for doc, at in places for i in range(length)}
    for row in repeats.without_repeats(documents, length).collect():
        kept = bytes(b for i, b in enumerate(data[row.doc_id]) if (row.doc_id, i) not in covered)
        assert bytes(row.kept) == kept, row.doc_id
    assert repeats.without_repeats(nothing, length).count() == 0


def test_repeated_passages_match_brute_force(documents, nothing):
    size, texts = 12, [*TEXTS, "漢字 " + "かな漢字交じり文の例です" * 2]
    spans = [[m.span() for m in re.finditer(r"[\u3000-\u9fff]|[^\s\u3000-\u9fff]+", text or "")] for text in texts]
    seen = {}
    for doc, found in enumerate(spans):
        for i in range(len(found) - size + 1):
            seen.setdefault(tuple(texts[doc][a:b] for a, b in found[i : i + size]), []).append((doc, found[i][0], found[i + size - 1][1]))
    covered = {(doc, at) for places in seen.values() if len(places) > 1 for doc, start, end in places for at in range(start, end)}
    more = documents.sparkSession.createDataFrame([(len(TEXTS), texts[-1], "x", 1, "s")], SCHEMA)
    for row in repeats.without_passages(documents.union(more), size).collect():
        assert bytes(row.kept).decode() == "".join(c for i, c in enumerate(texts[row.doc_id] or "") if (row.doc_id, i) not in covered), row.doc_id
    assert len(covered) > 1000 and repeats.without_passages(nothing, size).count() == 0


def test_word_passages_are_found_through_ordered_suffixes(spark):
    words, own = prose(20).split(), [prose(15) for _ in range(4)]
    # made up for the test: a line that repeats itself, with other words around it
    texts = [f"{own[0]} {' '.join(words)} {own[1]}", f"{own[2]}\n{'  '.join(words)}", "on the. " * 90 + own[3], prose(9) + " on the." * 70]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = {r.key: r.doc_id for r in documents.select("doc_id", F.xxhash64("text").alias("key")).collect()}
    found = repeats.repeated_spans(documents, 20, units=repeats.as_words).collect()
    covered = {keys[r.text_key]: {i for span in r.spans for i in range(span.start, span.end)} for r in found}
    assert covered == {0: set(range(15, 35)), 1: set(range(15, 35)), 2: set(range(180)), 3: set(range(9, 149))}


def test_texts_of_rows_without_an_id_are_compared(spark):
    words = prose(200).split()
    near, shared = " ".join([*words[:-1], "edit"]), " ".join(words[50:150])
    rows = [(7, " ".join(words)), (None, near), (None, near), (8, f"{prose(20)} {shared}"), (9, prose(40)), (None, prose(40))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    groups = similar.similar_documents(documents, 3, 90).collect()
    assert sorted((str(r.doc_id), str(r.component)) for r in groups) == [("7", "7"), ("8", "8"), ("9", "9"), ("None", "7"), ("None", "7"), ("None", "None")]
    passage = prose(30)
    pair = spark.createDataFrame([(1, f"one {passage}"), (None, f"{passage} two")], documents.schema)
    assert sorted(bytes(r.kept) for r in repeats.without_repeats(pair, 60).collect()) == [b" two", b"one "]


def test_merging_runs_gives_sorted_strings_and_shared_lengths():
    strings = [bytes(rnd.choices(b"ab", k=rnd.randint(0, 12))) for _ in range(300)]
    runs = [repeats.front_coded(sorted(strings[i::7])) for i in range(7)]
    merged = [(shared, string) for _, _, shared, string in repeats.merged(runs)]
    assert [string for _, string in merged] == sorted(strings)
    for (_, before), (shared, string) in zip(merged, merged[1:]):
        assert shared == len(os.path.commonprefix([before, string]))


def test_packed_pieces_hold_every_token_once(documents, nothing):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(documents, TOKENIZER, sequence_tokens=64, open_sequences=8).collect()
    for doc, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        ids = [int.from_bytes(r.ids[i : i + 4], "little") for r in pieces for i in range(0, len(r.ids), 4)]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 64 for r in pieces[1:])
    for sequence in {r.sequence_id for r in rows}:
        upto = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == upto
            upto += r.length
        assert upto <= 64
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def test_added_tokens_in_a_text_keep_their_ids():
    from tokenizers import Tokenizer

    reference, encoder = Tokenizer.from_file(TOKENIZER), packing.byte_level_encoder(TOKENIZER)
    for text in ("one <|endoftext|> two<|endoftext|><|endoftext|>\n", "<|endoftext|", "a  <|endoftext|>  b", BASE):
        ids = encoder.encode_to_numpy(text, allowed_special="all").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids, text


def test_endless_runs_of_one_character_are_packed():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(TOKENIZER)
    for text in (" " * 999_999, "\n" * 1_000_000, "a <|endoftext|>" + " " * 999_999 + "b", "a" * 300_000):
        assert packing.token_ids(text, TOKENIZER).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_languages_and_texts_without_letters(spark, nothing):
    makers = {"aa": "abcde", "zz": "vwxyz"}
    rows = [(i, "".join(rnd.choices(makers[lang] + " ", k=200)), lang) for i, lang in enumerate(["aa", "zz"] * 20)]
    examples = spark.createDataFrame(rows[:30], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([*rows[30:], (90, None, None), (91, "12 ... —", None), (92, "", None)], examples.schema)
    got = {r.doc_id: r for r in language.identify_languages(asked, examples, rounds=60, batch=64).collect()}
    assert all(got[i].language == lang for i, _, lang in rows[30:])
    assert {got[i].language for i in (90, 91, 92)} == {"und"}
    assert language.identify_languages(asked, nothing).select("language").distinct().collect()[0][0] == "und"


def test_quality_scores_separate_held_out_texts(spark, nothing):
    rows = [(i, prose(40) if i % 2 else " ".join(w + "***" for w in prose(40).split()), i % 2) for i in range(80)]
    documents = spark.createDataFrame([*rows, (99, None, None), (100, "", None), (None, "x", None), (101, "é" * 3_000_000, None), (7, "again", 1)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(60)), (99, 1), (None, 0), (98, 0), (3, 1), (61, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_model.score_quality(documents, labels, buckets=1 << 12).collect()}
    assert min(got[i] for i, _, good in rows[60:] if good) > max(got[i] for i, _, good in rows[60:] if not good)
    assert all(0 <= score <= 1 for score in got.values()) and len(got) == 84
    unlearned = quality_model.score_quality(documents, labels.limit(0), buckets=1 << 12)
    assert {r.score for r in unlearned.select("score").distinct().collect()} == {0.5}
    assert quality_model.score_quality(nothing, labels, buckets=1 << 12).count() == 0


def test_learned_texts_are_few_and_picked_by_id(spark):
    documents = spark.range(500).selectExpr("id", "concat('text ', id) AS text")
    labels = documents.selectExpr("id", "int(id % 2) AS label")
    first = quality_model.labelled_texts(documents.repartition(7), labels, 40)
    assert len(first) == 40 and first == quality_model.labelled_texts(documents, labels.repartition(3), 40)
    assert all(int(text[5:]) % 2 == label for text, label in first)


def test_features_follow_characters_not_bytes():
    def found(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return np.concatenate([kind for kind, _ in quality_model.features(data, np.array([0, len(data)]), 1 << 30)])

    # one word, and of five characters four runs of two and two runs of four
    assert len(found("abcde")) == len(found("äöü漢字")) == 1 + 4 + 2
    assert len(np.intersect1d(found("漢字"), found("x漢字x"))) == 1


def test_rules_reject_only_what_labels_certify(spark, nothing):
    rows = [(i, prose(30) if i % 5 else prose(30).replace(" ", " ### "), "x") for i in range(2000)]
    documents = spark.createDataFrame([*rows, (5000, None, None), (5001, "", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, _, _ in rows], "doc_id long, quality int")
    broken = {r.doc_id: r.broken for r in quality_rules.judge_documents(documents, labels).collect()}
    assert all(("symbols" in broken[i]) == (i % 5 == 0) for i, _, _ in rows)
    assert broken[5000] == broken[5001] == []
    few = quality_rules.judge_documents(documents, labels.limit(20)).where(F.size("broken") > 0)
    assert few.count() == 0


def test_main_text_leaves_out_everything_but_the_article(spark):
    page = (
        "<title>t</title><body><header>H</header><nav><a href=/>menu</a></nav><p class=notice>We use cookies</p><article><h1>Head</h1>"
        "<p>One &lt;b&gt;&nbsp; two<p>th<b>re</b>e<div class='comments'><p>nice</p></div><script>'</p>'</script><p>end</article><footer>f</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>x</nav>"), (5, "<p>unclosed <b")], "page_id long, html string")
    got = {r.page_id: r.main_text for r in extraction.extract_text(pages).collect()}
    assert got == {1: "Head\nOne <b> two\nthree\nend", 2: "", 3: "", 4: "", 5: "unclosed"}


def test_text_after_scripts_that_hold_less_than_signs_is_kept():
    script = "<script>for(i=0;i<n;i++){f(i)}</script>"
    assert extraction.main_text(f"<p>one</p>{script}<p>two</p>{script}<p>three") == "one\ntwo\nthree"
    assert extraction.main_text("<title>a<b</title><STYLE>/*<x '*/</Style ><p>one<textarea></p><!--</textarea> two") == "one two"
    assert extraction.main_text("<svg><title/><path d=''/></svg><p>one</p><script>'</scripts>'") == "one"


def test_articles_are_not_lost():
    russian = "Сегодня в городе открылась большая выставка, на которой показали работы молодых художников со всей страны."
    links = "<ul><li><a href=1>first link</a><li><a href=2>second link</a></ul>"
    assert extraction.main_text(f"<article><h1>Links</h1>{links}<p>Short end.</p></article>") == "Links\nfirst link\nsecond link\nShort end."
    assert extraction.main_text(f"<h1>Links</h1>{links}<p>Short end.</p>") == "Links\nShort end."
    assert extraction.main_text(f"<div><a href=/>Домой</a></div><p>{russian}</p>") == russian
    assert extraction.main_text(f"<div class='search-engine-guide'><p>{russian}</div><div class='nav-bar'>x</div><div id=site_search>y</div>") == russian
    assert extraction.main_text("<p>We <span class=ad>buy <span>now</span> cheap</span> read.</p>") == "We read."


def test_deep_pages_take_time_in_proportion():
    import time

    began = time.process_time()
    assert extraction.main_text("<div>" * 200_000 + "text" + "</div></p>" * 200_000) == "text"
    assert extraction.main_text("<p>" + "long text " * 1_000_000 + "</p>") == ("long text " * 1_000_000).strip()
    assert time.process_time() - began < 60


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up turns: the result of "a" is recorded first, "b" builds on "a", "c" and "d" on each other
    messages = spark.createDataFrame([
        (1, 0, "tool", "found", "a", None, None, None), (1, 5, "user", "hi", None, None, None, None),
        (1, 6, "assistant", None, "a", "search", '{"q": "x", "n": 1.0}', None), (1, 2, "assistant", "", "b", "search", '{"n":"2"}', ["a"]),
        (1, 7, "assistant", "", "c", "none", "{", ["d"]), (1, 8, "assistant", "", "d", "search", '{"q":"y"}', ["c"]), (2, None, None, None, None, None, None, None),
    ], "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, after array<string>")
    tools = spark.createDataFrame([("search", {"q": "string", "n": "number"}, ["q"])], "tool string, parameters map<string,string>, required array<string>")
    rows = chat.format_messages(messages, tools).where("conv_id = 1").orderBy("position").collect()
    assert [re.findall(r'"call_id":"(\w)"', r.message) for r in rows] == [[], ["a"], ["a"], ["b"], ["c"], ["d"]]
    assert rows[1].message.startswith('{"arguments":{"n":1,"q":"x"},"call_id":"a"')
    assert rows[3].problems == ["call without a result", "missing argument: q", "wrong type: n"]
    assert "unknown tool" in rows[4].problems and "builds on an unknown call or on itself" in rows[5].problems


def places_one_by_one(calls):
    """{call: (place, ordered)} of one conversation, settling one call after the other."""
    found, waiting = {}, dict(calls)
    while ready := [key for key, (_, after) in waiting.items() if all(needs in found for needs in after)]:
        for key in ready:
            turn, after = waiting.pop(key)
            found[key] = max([(turn, 0), *((found[needs][0], found[needs][1] + 1) for needs in after)])
    return {key: (found.get(key, (turn, 0)), key in found) for key, (turn, _) in calls.items()}


def test_calls_follow_those_they_build_on_within_few_rounds(spark, monkeypatch):
    # made-up calls: random ones with circles and unknown ids, and a chain of a hundred recorded backwards
    conversations = {1: {f"c{i}": (100 - i, [f"c{i - 1}"] if i else None) for i in range(100)}}
    for conv in range(2, 40):
        size = rnd.randint(1, 14)
        conversations[conv] = {f"c{i}": (rnd.randint(0, 9), [f"c{rnd.randint(0, size if rnd.random() < 0.1 else max(i - 1, 0))}" for _ in range(rnd.choice((0, 1, 1, 2, 3)))] if i else []) for i in range(size)}
    rows = [(conv, key, turn, after) for conv, calls in conversations.items() for key, (turn, after) in calls.items()]
    written, keep = [], chat.materialize
    monkeypatch.setattr(chat, "materialize", lambda frame: (written.append(1), keep(frame))[1])
    placed = chat.call_order(spark.createDataFrame(rows, "conv_id long, call_id string, turn int, after array<string>")).collect()
    expected = {(conv, key): found for conv, calls in conversations.items() for key, found in places_one_by_one({k: (t, a or []) for k, (t, a) in calls.items()}).items()}
    assert len(placed) == len(rows) and {(r.conv_id, r.call_id): (tuple(r.place), r.ordered) for r in placed} == expected
    assert len(written) <= 16 and {ordered for _, ordered in expected.values()} == {True, False}
    nothing = spark.createDataFrame([], "conv_id long, call_id string, turn int, after array<string>")
    assert chat.call_order(nothing).count() == 0
