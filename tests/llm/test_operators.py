"""Corpus operators on small made-up rows, against brute force where results are exact."""

import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (
    components,
    decontamination,
    language,
    line_duplicates,
    main_text,
    near_duplicates,
    packing,
    passages,
    quality_rules,
    toxicity,
    url_filters,
)
from ledgerlake.llm.text_arrays import Words, string_buffers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, line string, id long, score double"


def made_up_text(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts with copies, near copies, odd rows, and columns named like the operators' own."""
    rng = random.Random(5)
    texts = ["", None, "   ", "\n\n", "one", "one", "É x", "!!! ???", "ha " * 500, made_up_text(rng, 30_000)]
    for _ in range(12):
        base = made_up_text(rng, 60).split()
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy[:30]) + "\n" + " ".join(copy[30:]))
    rows = [(i, t, None if i % 3 else "x", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text for r in documents.collect()}


def test_near_duplicate_groups_equal_brute_force(documents, texts):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    got = near_duplicates.near_duplicate_groups(documents, words=4).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}


def test_rows_of_wanted_keys_pass_the_bitmap(spark):
    rows = spark.range(20000).select("id", (F.col("id") % 7).alias("part"))
    wanted = spark.range(0, 20000, 10)
    passed = {r.id: r.part for r in near_duplicates._among(rows, "id", wanted).collect()}
    assert all(passed[key] == key % 7 for key in range(0, 20000, 10)) and len(passed) < 2020
    assert near_duplicates._among(rows, "id", wanted.limit(0)).count() == 0


def test_links_of_a_block_follow_its_members():
    size, earlier = 50, 1
    block = pa.table({
        "id": np.arange(size), "component": np.arange(size), "number": np.full(size, earlier), "block": np.full(size, 7),
        "side": np.zeros(size, np.int64), "places": [bytes(128)] * size, "shingles": [np.arange(9, dtype=np.uint64).tobytes()] * size,
        "short_bands": [np.arange(i, i + 32, dtype=np.uint32).tobytes() for i in range(0, 32 * size, 32)],
    })
    batches = block.to_batches(max_chunksize=20)
    members = list(near_duplicates._candidates(0.8)(iter(batches)))
    assert sum(len(batch) for batch in members) == size
    links = pa.Table.from_batches(near_duplicates._linking(0.8, 80)(iter(members)))
    assert len(links) == size - 1
    assert {*links["a"].to_pylist(), *links["b"].to_pylist()} == set(range(size))


def test_components_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)) + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 900: 900, 901: 900}


def test_repeated_lines_equal_brute_force(documents, texts):
    first, earlier, removed = {}, [], set()
    for key in sorted(texts):
        for place, line in enumerate((texts[key] or "").split("\n")):
            line = line.strip(" \t\r\f\v")
            if not line:
                continue
            if line in first:
                removed.add((key, place))
                continue
            first[line] = (key, place)
            words = line.split(" ")
            if len(words) >= line_duplicates.NEAR_WORDS:
                if any(one_word_apart(words, other) for other in earlier):
                    removed.add((key, place))
                earlier.append(words)
    near = {line for line, at in first.items() if at in removed}
    for key in texts:
        for place, line in enumerate((texts[key] or "").split("\n")):
            if line.strip(" \t\r\f\v") in near:
                removed.add((key, place))
    got = {(r.id, r.place) for r in line_duplicates.repeated_lines(documents).collect()}
    assert got == removed
    cleaned = {r.doc_id: r for r in line_duplicates.without_repeated_lines(documents).collect()}
    assert cleaned.keys() == texts.keys() and cleaned[1].text is None and cleaned[0].text == ""


def test_lines_of_the_same_neighbours_in_another_order(spark):
    rng = random.Random(8)
    menus = [
        "Home | About | Contact | News | Sign in now",
        "Home | Contact | About | News | Sign in now",
        "Home | Contact | About | News | Sign in here",
    ]
    lines = menus + [" ".join(rng.choice("ab|") for _ in range(rng.randint(8, 11))) for _ in range(250)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    want = {
        i
        for i, line in enumerate(lines)
        if any(line == other or one_word_apart(line.split(" "), other.split(" ")) for other in lines[:i])
    }
    first = {line: i for i, line in reversed(list(enumerate(lines)))}
    want |= {i for i, line in enumerate(lines) if first[line] in want}
    assert 2 in want and 1 not in want
    assert {r.id for r in line_duplicates.repeated_lines(docs).collect()} == want


def one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_packing_is_an_exact_round_trip(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {}
    for key, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], "<u4")
            want[key, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    got = packing.pack_documents(documents, path).collect()
    assert {(r.id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = [0]
        for offset, length in sorted(placed):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_words_have_the_tokenizer_s_ids_whatever_was_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    usual = ["hello", "<|endoftext|>", "a<|startoftext|>b", "É", "it's"]
    for _ in range(40):
        text = " ".join([*rng.choices(usual, k=5), *made_up_text(rng, rng.choice([0, 3, 30])).split()])
        ids, counts = tokens.encode(Words(pa.array([text])))
        assert ids.tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert counts.sum() == len(ids)


@pytest.mark.parametrize("seed", range(5))
def test_plan_holds_every_piece_and_is_near_the_bound(seed):
    rng = random.Random(seed)
    pieces = {rng.randint(1, 100): rng.randint(1, 40) for _ in range(30)}
    plan = packing.plan_sequences(dict(pieces), 100)
    held = defaultdict(int)
    for many, inside in plan:
        assert sum(length * each for length, each in inside.items()) <= 100
        for length, each in inside.items():
            held[length] += many * each
    assert held == pieces
    total, large = sum(k * v for k, v in pieces.items()), sum(v for k, v in pieces.items() if k > 50)
    assert sum(many for many, _ in plan) <= 1.1 * max(total / 100, large) + 1


def test_benchmark_items_are_found_also_with_other_values(spark):
    plain = "the train leaves the old station at noon and reaches the coast before the rain begins to fall"
    item = "A driver covers 120 km in 3 hours while his friend Anna walks slowly along the same quiet road to town"
    other = "A driver covers 450 miles in 9 hours while his friend Bertha walks slowly along the same quiet road to town"
    shout = re.sub(r" ", "!! ", item.upper())
    rows = [(1, f"before {item} after", 0), (2, other, 0), (3, plain, 0), (4, None, 0), (5, "", 0), (6, shout, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, window long")
    items = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    got = {(r.id, r.item_id) for r in decontamination.find_contamination(docs, items).collect()}
    assert got == {(1, 9), (2, 9), (6, 9)}


def test_short_benchmark_items_must_occur_whole(spark):
    rows = [(1, "he asked: which planet has the largest moon? nobody knew"), (2, "which planet has the largest sea")]
    docs = spark.createDataFrame([*rows, (3, "which planet")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Which planet has the largest moon?"), (6, "which planet")], "item_id long, text string")
    got = {(r.id, r.item_id) for r in decontamination.find_contamination(docs, items).collect()}
    assert got == {(1, 5)}


def test_texts_are_cut_alike_behind_any_other_text():
    rng = random.Random(9)
    for _ in range(500):
        text, other = made_up_text(rng, 40), made_up_text(rng, rng.randint(1, 5))
        alone = passages.chunk_ends(*string_buffers(pa.array([text])))
        behind = passages.chunk_ends(*string_buffers(pa.array([other, text])))
        assert [e - len(other) for e in behind if e > len(other)] == alone.tolist()


def test_a_character_cut_by_a_passage_stays(spark):
    docs = spark.createDataFrame([(1, "aéßb")], "doc_id long, text string")
    found = spark.createDataFrame([(1, 2, 2, False)], "id long, start long, length long, first boolean")
    assert passages.without_repeats(docs, found).first().text == "aéßb"


def test_shared_passages_are_found_after_insertions(spark):
    rng = random.Random(3)
    shared = made_up_text(rng, 60)
    rows = [(i, f"{made_up_text(rng, 40 + i)} {shared} {made_up_text(rng, 30)}") for i in range(6)]
    rows += [(10, made_up_text(rng, 200)), (11, None), (12, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.shared_passages(docs)
    assert {r.id: r.first for r in found.collect()} == {i: i == 0 for i in range(6)}
    left = {r.id: r.text for r in passages.without_repeats(docs, found).collect()}
    assert left[0] == rows[0][1] and left[10] == rows[6][1] and left[11] is None
    assert all(len(left[i]) < len(rows[i][1]) - len(shared) / 2 for i in range(1, 6))


def test_text_statistics_equal_brute_force(documents, texts):
    for r in quality_rules.text_statistics(documents).collect():
        text = texts[r.id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = defaultdict(list)
        for i, window in enumerate(windows):
            seen[window].append(i)
        covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == want


def test_decision_list_finds_planted_rules():
    rng = np.random.default_rng(2)
    table = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    bad = (table["a"] > 0.8) | (table["b"] < 0.2) & (table["c"] > 0.5)
    rules = quality_rules.learn_decision_list(table, bad)
    caught = np.any([quality_rules._holds(table, rule) for rule in rules], axis=0)
    assert (caught == bad).mean() > 0.97
    assert quality_rules.learn_decision_list(table, np.zeros(3000, bool)) == []


def test_models_learn_and_judge_odd_rows(spark, documents):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choice("abcde" if i % 2 else "uvwxyz") for _ in range(5)) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["grumble", "grumbling"])  # stands for an insult
        rows.append((i, " ".join(words), lang, int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = labelled.where("doc_id < 300"), labelled.where("doc_id >= 300")

    model = language.train_language_model(train)
    judged = language.identify_languages(test, model, {"lang": "lang"}).collect()
    assert all(r.lang == r.language for r in judged)
    odd = {r.key: r for r in language.identify_languages(documents, model, {"doc_id": "key"}).collect()}
    assert all((odd[i].language, odd[i].score) == ("und", 0.0) for i in (0, 1, 2, 3, 7))

    weights = toxicity.train_toxicity_model(train, train.select("doc_id", "toxic"))
    scores = {r.id: r.score for r in toxicity.score_toxicity(test, weights).collect()}
    assert min(s for i, s in scores.items() if i % 5 == 0) > max(s for i, s in scores.items() if i % 5)
    assert toxicity.score_toxicity(documents, weights).count() == documents.count()


def test_urls(spark):
    urls = [
        "https://A.Example.com/de/x?q", "http://example.net/en/1", "http://example.net/fr/", "x", None, "ftp://h",
        "https://notexample.com/de/", "http://a.org/fr/x#y",
    ]
    bad = [f"http://pills{i}.shop.example.edu/buy/pills/{i}" for i in range(30)]
    good = [f"http://news.example.edu/read/story/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls + bad + good)), "page_id long, url string")
    labelled = pages.where("page_id >= 8").withColumn("bad", F.col("page_id") < 38)
    rules = url_filters.mine_token_rules(labelled)
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules, url_filters.SITE_RULES).collect()}
    assert got[0] == ("a.example.com", "/de/x", "example.com/de/", "block")
    assert got[1][2:] == ("example.net/en/", "allow") and got[2][2:] == ("net/", "block")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5] == ("h", "", None, "allow")
    assert got[6][2] is None and got[7][2:] == ("org/fr/", "allow")
    assert all(got[i][3] == ("block" if i < 38 else "allow") for i in range(8, 98))


def test_labels_that_do_not_depend_on_urls_give_no_rule(spark):
    rng = random.Random(2)
    words = [made_up_text(rng, 1) for _ in range(40)]
    urls = [("http://example.edu/" + "/".join(rng.sample(words, 4)), rng.random() < 0.26) for _ in range(1000)]
    assert url_filters.mine_token_rules(spark.createDataFrame(urls, "url string, bad boolean")).count() == 0


def test_pages_of_one_long_title_give_one_rule(spark):
    title = sorted({a + b for a in "bcdfg" for b in ("ab", "ec", "id", "of", "ug", "yh")})
    urls = [(f"http://example.edu/{'-'.join(title)}/{i}", True) for i in range(20)]
    urls += [(f"http://example.edu/{i}", False) for i in range(60)]
    rules = url_filters.mine_token_rules(spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert [(r.tokens, r.pages) for r in rules] == [(title, 20)]


def test_main_text_in_an_unseen_layout(spark):
    rng = random.Random(6)
    paragraphs = [made_up_text(rng, 40) for _ in range(60)]
    pages = [
        (i, "<body><nav><a href=/>x</a></nav><article>" + "".join(f"<p>{p}" for p in rng.sample(paragraphs, 6)) + "</article></body>")
        for i in range(80)
    ]
    forest = main_text.train_extractor(spark.createDataFrame(pages, "page_id long, html string"))
    first, second = paragraphs[:2]
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><header><a href=/>Home</a></header>"
        "<div class='sidebar'><ul><li><a href=/>One</a></li><li><a href=/>Two</a></li></ul></div>"
        f"<div class='content'><p>{first} &amp;\n  more</p><p>{second}</p></div>"
        f"<div class='comments'><div class='comment'><p>{paragraphs[2][:90]}</p></div></div>"
        "<footer><p>All rights</p></footer></body></html>"
    )
    odd = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(odd, forest, ["page_id"]).collect()}
    assert got == {1: f"{first} & more\n{second}", 2: "", 3: ""}


def test_main_text_without_head_end_or_article(spark):
    rng = random.Random(7)
    frame = "<nav><ul><li><a href=/>One</a><li><a href=/>Two</a></ul></nav>"
    texts = {i: [made_up_text(rng, 40) for _ in range(3)] for i in range(6)}
    pages = [
        (i, f"<html><head><title>T</title><body>{frame}<div class=content>{''.join(f'<p>{t}' for t in found)}</div></body>")
        for i, found in texts.items()
    ]
    table = spark.createDataFrame(pages, "page_id long, html string")
    got = main_text.extract_main_text(table, main_text.train_extractor(table), ["page_id"])
    assert {r.page_id: r.text for r in got.collect()} == {i: "\n".join(found) for i, found in texts.items()}


def test_deeply_nested_pages_take_linear_time():
    started = time.monotonic()
    for tag in ("div", "center", "li"):
        page = main_text.parse_page(f"<{tag}>" * 30_000 + "deep" + "</p></b></td>" * 30_000)
        assert len(main_text.element_features(page)) == len(page) - 1
        assert main_text.choose_elements(page, np.full(len(page) - 1, 0.9)).all()
    assert time.monotonic() - started < 60


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int, url string, bad boolean")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert line_duplicates.without_repeated_lines(empty).count() == 0
    assert packing.pack_documents(empty, path).count() == 0
    assert passages.shared_passages(empty).count() == 0
    assert decontamination.find_contamination(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language.identify_languages(empty, language.train_language_model(empty), {"doc_id": "id"}).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity_model(empty, empty)).count() == 0
    assert quality_rules.train_quality_rules(empty, empty) == []
    assert url_filters.mine_token_rules(empty).count() == 0
