"""Each corpus operator on small texts made up here, odd rows included."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from flightwx.llm import cutting_stock, sharding, web_blocks
from flightwx.llm.decontamination import find_benchmark
from flightwx.llm.jaccard_join import one_of_each, similar_documents
from flightwx.llm.packing import pack
from flightwx.llm.quality import fit_quality, isotonic, score_quality
from flightwx.llm.quotations import link_quotations
from flightwx.llm.sharding import shard_documents
from flightwx.llm import target_likelihood
from flightwx.llm.labels import held_out
from flightwx.llm.target_likelihood import judge_texts
from flightwx.llm.token_lengths import token_lengths
from flightwx.llm.tokens import default_vocabulary, encoder
from flightwx.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from flightwx.llm.web_text import extract_text

DOCS = "doc_id long, text string, label string, size long"  # the last two clash with names used inside
ODD = [(9000, None, "x", 1), (9001, "", None, None), (9002, "  \n\t ", "x", 1), (None, "no id here", "x", 1)]
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "so", "vi", "") for c in ("n", "ra", "st", "k")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def documents(spark, texts, odd=True):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + (ODD if odd else []), DOCS)


def brute_components(texts, width, percent):
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w)} if 0 < len(w) < width else {tuple(w[i : i + width]) for i in range(len(w) - width + 1)})
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_brute_force(spark, width, percent):
    rng = random.Random(5)
    texts = [prose(k, n) for k, n in enumerate((3, 8, 12, 14, 16, 40, 120))]
    for k in range(60):  # copies with none to six words changed
        words = rng.choice(texts[:7]).split()
        for _ in range(k % 7):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    got = {r.doc_id: r.component_id for r in similar_documents(documents(spark, texts), width, percent).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts, width, percent)
    assert [got[i] for i in (9000, 9001, 9002, None)] == [9000, 9001, 9002, None]


def test_one_of_each_keeps_columns_and_odd_rows(spark):
    docs = documents(spark, [prose(1, 60), prose(2, 60), prose(1, 60)])
    kept = one_of_each(docs.union(docs.where("doc_id = 1")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 1, 9000, 9001, 9002]


def test_toxicity_tells_insults_spelled_out_or_not(spark):
    # "blorfak" and "zwindel" are insults made up for this test.
    texts = [prose(k, 60) + (" you blorfak zwindel. " if k % 4 == 0 else " ") + prose(k + 999, 20) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(3, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels)
    new = [prose(501, 50), prose(502, 50) + " blor-fak and zwin.del", prose(503, 50) + " b l o r f a k zwindxel", prose(504, 900)]
    got = {r.doc_id: r for r in score_toxicity(documents(spark, new), model).collect()}
    assert [got[i].predicted for i in range(4)] == [0, 1, 1, 0]
    assert all(got[i].predicted == 0 and 0 <= got[i].score <= 1 for i in (9000, 9001, 9002, None))
    assert sorted(r.doc_id for r in without_toxic(documents(spark, new, odd=False), model).collect()) == [0, 3]


def test_quality_on_held_out_texts(spark):
    junk = lambda k: " ".join(w.upper() + "!!" for w in prose(k, 60).split())
    texts = [junk(k) if k % 3 == 0 else prose(k, 80) for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(240)], "doc_id long, quality int")
    docs = documents(spark, texts)
    rows = [r for r in score_quality(docs, fit_quality(docs, labels)).collect() if r.doc_id is not None and r.doc_id < 9000]
    held = [r for r in rows if r.held_out]
    assert held and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.95


def test_isotonic_pools_violators_and_ties():
    x, y = isotonic(np.array([1.0, 1, 2, 3, 4]), np.array([0.0, 1, 1, 0, 1]))
    assert np.interp([1, 2, 3, 4], x, y).tolist() == [0.5, 0.5, 0.5, 1]


def test_base_rules_count_repeats(spark):
    texts = [prose(1, 60), "a b c d a b c e", "one two\n\none two\nTwo # $", " ".join(["x y z"] * 30)]
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_texts(documents(spark, texts), labels).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_repeat_words) == (8, 8, 6)
    assert (got[2].n_dup_lines, got[2].n_symbols) == (1, 2)
    assert got[0].kept and got[1].base_failed and got[3].base_failed and not got[3].kept
    assert got[9000].n_words == 0 and got[9000].base_failed


def test_likelihood_does_not_fade_in_a_large_vocabulary(spark):
    # Every text has many words of its own; those of bad texts share some with each other only.
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(3200))
    texts = [own(k) + " " + " ".join(f"{'bad' if k % 2 else 'good'}{i}" for i in range(800)) for k in range(400)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(200)], "doc_id long, quality int")
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in judge_texts(docs, labels).collect()}
    assert all(got[k].kept == (k % 2 == 0) for k in range(400))


def test_ratios_equal_plain_counts_of_words_and_pairs(spark, monkeypatch):
    texts = [prose(k, 60 + k) + (" spam ham eggs" * 9 if k % 2 else " fine day") for k in range(60)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(60)], "doc_id long, quality int")
    docs = documents(spark, texts, odd=False)
    out = {r.doc_id for r in docs.where(held_out()).collect()}
    grams = [[*w, *zip(w, w[1:])] for w in map(str.split, texts)]
    corpus, target = Counter(), Counter()
    for k, g in enumerate(grams):
        corpus.update(g)
        target.update(g if k % 2 == 0 and k not in out else [])
    usual, doubt = target.total() / corpus.total(), target_likelihood.DOUBT
    for vocabulary in (1 << 23, 100):  # all but the rarest have a ratio of their own; then only the commonest do
        monkeypatch.setattr(target_likelihood, "VOCABULARY", vocabulary)
        rare = [g for g, n in corpus.items() if n < max(doubt, corpus.total() / vocabulary)]
        assert len(corpus) - len(rare) <= vocabulary
        ratio = lambda t, n: math.log((t + doubt * usual) / (n + doubt) / usual)
        own = {g: ratio(target[g], n) for g, n in corpus.items()} | dict.fromkeys(rare, ratio(sum(target[g] for g in rare), sum(corpus[g] for g in rare)))
        for r in judge_texts(docs, labels).collect():
            assert abs(r.ratio - sum(map(own.get, grams[r.doc_id])) / len(grams[r.doc_id])) < 0.1  # of 65,536 buckets, a few are shared


def test_benchmark_found_with_other_numbers_and_names(spark):
    item = "how many litres does the tank of Kerala hold after 12 hours if the pump moves 30 litres every hour and then Kerala stops"
    other = item.replace("Kerala", "Bergen").replace("12", "17")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    docs = documents(spark, [prose(1, 30) + " " + item + " " + prose(2, 30), prose(3, 31) + " " + other, prose(4, 200)])
    got = {(r.doc_id, r.item_id) for r in find_benchmark(docs, benchmark).collect()}
    assert {(0, 1), (1, 1)} <= got and not {d for d, _ in got} & {2, 9000, 9001, 9002}


def test_short_questions_of_names_and_numbers_are_found(spark):
    texts = ["When was Albert Einstein born?", "What is 7 + 5?", "Is Paris in France?", "Which of Rome, Oslo, Paris, Bonn, Kyiv, Riga, Lima, Cairo, Delhi and Quito is in Peru?"]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = documents(spark, [prose(k, 30 + k) + ". " + t + " " + prose(k + 50, 30) for k, t in enumerate(texts)] + ["It is 7 or 5. Is Rome in Italy?"])
    assert {(r.doc_id, r.item_id) for r in find_benchmark(docs, benchmark).collect()} == {(k, k) for k in range(4)}


def test_copies_are_found_after_glued_units(spark):
    item = "why did Tom leave early when Anna asked Tom to stay and then Anna told Tom that the last boat to Oslo was late"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, ["so " * k + "it grew 30% and 5km then. " + item + " " + prose(k, 20) for k in range(4)], odd=False)
    assert {r.doc_id for r in find_benchmark(docs, benchmark).collect()} == {0, 1, 2, 3}


def test_questions_are_found_with_longer_numbers_and_names(spark):
    item = "in a shop 3 pens cost 2 euros and 4 books cost 7 euros and 5 bags cost 20 euros so how much does Tom pay for one of each"
    other = item.replace("2 euros", "2.50 euros").replace("7", "7.25").replace("20 ", "1,200 ").replace("Tom", "Anna Maria Berg")
    benchmark = spark.createDataFrame([(1, item), (2, "Tom asked the old man why the boat to the island had left without Tom")], "item_id long, text string")
    docs = documents(spark, ["so " * k + other + " " + prose(k, 20) for k in range(4)] + ["Quiz Tom asked the old man why the boat to the island had left without Tom Answer"], odd=False)
    assert {(r.doc_id, r.item_id) for r in find_benchmark(docs, benchmark).collect()} == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)}


def test_copies_are_found_in_any_case(spark):
    item = "Why did Tom Berg leave Oslo early when Anna asked Tom Berg to stay and then told Maria that the last boat was late"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, [prose(k, 20 + k) + " " + t + " " + prose(k, 20) for k, t in enumerate((item, item.lower(), item.upper(), prose(9, 30)))])
    assert {r.doc_id for r in find_benchmark(docs, benchmark).collect()} == {0, 1, 2}


def test_common_phrases_leave_clean_texts(spark):
    items = ["What is it?", "What is the capital of France?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["She asked what is it that you want", "Where is it now", "Oslo is the capital of Norway", "Question 1\nWhat is it?\nA boat", "so what is the capital of france then"]
    assert {(r.doc_id, r.item_id) for r in find_benchmark(documents(spark, texts), benchmark).collect()} == {(3, 0), (4, 1)}


def test_packing_is_a_gapless_exact_round_trip(spark):
    texts = [prose(k, 5 + 37 * k % 900) for k in range(40)] + ["", prose(3, 2000)]
    rows = pack(documents(spark, texts, odd=False), length=256).collect()
    encode, ids, sequences = encoder(default_vocabulary()), {}, {}
    for r in rows:
        whole = np.array([*encode(texts[r.doc_id]), 0], "<u4")
        assert r.doc_tokens == len(whole) and r.ids_crc32 == zlib.crc32(whole[r.start : r.start + r.length].tobytes())
        ids.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, limit in [*((p, None) for p in ids.values()), *((p, 256) for p in sequences.values())]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert limit is None or end <= limit
    assert len(ids) == len(texts)


@pytest.mark.parametrize("length", [1000, 1024])
def test_short_documents_leave_little_padding(spark, length):
    rng = random.Random(8)
    texts = [" a" * rng.randrange(12, 24) for _ in range(6000)]
    rows = pack(documents(spark, texts, odd=False), length).collect()
    assert len(rows) == len(texts) and max(r.offset + r.length for r in rows) <= length
    assert sum(r.length for r in rows) >= 0.99 * length * len({r.sequence_id for r in rows})


def test_cutting_stock_places_every_piece():
    sizes, counts = np.array([3, 5, 7, 11]), np.array([40, 31, 22, 9])
    plan = cutting_stock.fill(sizes, counts, 16)
    assert (sum(p * n for p, n in plan) == counts).all() and all(p @ sizes <= 16 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.1 * (sizes @ counts) / 16 + 2


def test_length_histogram_answers_every_limit(spark):
    texts = [prose(k, 1 + 60 * k) for k in range(30)]
    lengths = [len(encoder(default_vocabulary())(t)) for t in texts]
    for r in token_lengths(documents(spark, texts, odd=False)).collect():
        assert r.longer == sum(n > r.length for n in lengths)
        assert r.whole_tokens == sum(n for n in lengths if n <= r.length)
        assert r.kept_tokens == sum(min(n, r.length) for n in lengths)


def test_shards_hold_equal_texts_together(spark):
    texts = [prose(k % 70, 20 + k % 70) for k in range(200)]
    rows = shard_documents(documents(spark, texts), 4).collect()
    assert len(rows) == 204 and len({(r.size, r.text_crc32, r.shard) for r in rows}) == len({(r.size, r.text_crc32) for r in rows})
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_smallest_cuts_match_brute_force():
    from itertools import combinations

    rng = random.Random(2)
    for _ in range(30):
        sizes = [rng.randint(1, 9) for _ in range(8)]
        got = sharding.smallest_cuts(sizes, 3)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in combinations(range(9), 2))
        assert got == sorted(got) and max(sum(s for s, g in zip(sizes, got) if g == k) for k in range(3)) == best


def test_quotes_link_replies(spark):
    # Messages made up for the test.
    turns = [(1, 0, "a", "Shall we meet?\nAt noon?"), (1, 1, "b", "> At NOON?\nRather at one."), (1, 2, "c", "> > At noon?\n> Rather at one.\nFine."), (1, 3, "d", None), (None, 4, "e", "> At noon?")]
    got = {r.turn: r for r in link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert [(got[t].replies_to, got[t].root, got[t].depth) for t in range(5)] == [(None, 0, 0), (0, 0, 1), (1, 0, 2), (None, 3, 0), (None, 4, 0)]
    assert got[2].text == "Fine." and got[2].quoted_levels == 2


def test_lines_that_quote_nobody_stay(spark):
    # Messages made up for the test.
    turns = [(1, 0, "a", "How do I print?\nIn a shell."), (1, 1, "b", "> How do I print?\n>\nLike this:\n>>> print(1)"), (1, 2, "a", "> a prompt"), (None, 3, "a", "> How do I print?")]
    got = {r.turn: r for r in link_quotations(spark.createDataFrame(turns + turns[1:2], "conv_id long, turn long, role string, text string")).collect()}
    assert [got[t].text for t in range(4)] == [turns[0][3], "Like this:\n>>> print(1)", "> a prompt", "> How do I print?"]
    assert [(got[t].replies_to, got[t].quoted_levels) for t in range(4)] == [(None, 0), (0, 1), (None, 0), (None, 0)]


def test_repeated_lines_link_to_the_message_meant(spark):
    # Messages made up for the test.
    texts = ["Is it far?", "> Is it far?\nYes.", "Is it dear?", "> Is it dear?\nYes.", "> Yes.\nPity.", "> > Is it far?\n> Yes.\nHow far?"]
    turns = [(1, t, "a", text) for t, text in enumerate(texts)]
    rows = link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    assert [(r.replies_to, r.root, r.depth) for r in rows] == [(None, 0, 0), (0, 0, 1), (None, 2, 0), (2, 2, 1), (3, 2, 2), (1, 0, 2)]


def test_article_text_without_the_rest(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/a">Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Fish &amp; chips</h1><p>First   <b>part</b><br>goes on<p>Yes.<div class="comments"><p>Nice!</p></div></article><aside>Ads</aside><footer>&copy; me</footer>"""
    rows = extract_text(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {1: "Fish & chips\nFirst part goes on\nYes.", 2: "", 3: ""}
    plain = "<div><a href=x>One</a></div><div>" + "word " * 80 + "</div><div>Short end here.</div>"
    assert web_blocks.main_text(plain).startswith("word word")


@pytest.mark.parametrize("names", ["single-post has-sidebar", "no-comments", "nav-closed"])
def test_names_of_the_whole_page_leave_its_article(names):
    text = "word " * 80
    for page in (f"<html class='{names}'><body class='{names}'><div>{text}</div>", f"<body id='{names}'><main class='{names}'><article class='{names}'><p>{text}</article></main>"):
        assert web_blocks.main_text(page + "<div class='sidebar'>Other news of the day</div>") == text.strip()
    assert web_blocks.main_text(f"<div class='page has-sidebar'><p>{text}</div>") == text.strip()


def test_text_after_icons_and_custom_elements_stays():
    text = "word " * 80
    page = f"<p>{text}<svg class='icon' viewBox=\"0 0 9 9\"/>one</p><button-group><p>two {text}</p></button-group><select-box></select-box><p>three <svg><path d='M0'/>icon</svg>{text}"
    assert web_blocks.main_text(page).split("\n") == [f"{text}one", f"two {text}".strip(), f"three {text}".strip()]


MENU = "<ul><li><a href=a>Home</a><li><a href=b>About us</a></ul>"
STORY = "<h1>Fish in the river</h1><p>" + "word " * 80 + "</p><p>Yes.</p><p>" + "more " * 60 + "</p>"
STORY_TEXT = "\n".join(["Fish in the river", ("word " * 80).strip(), "Yes.", ("more " * 60).strip()])


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form id=page>{MENU}{STORY}<footer>Some footer text</footer></form>",
        f"<div class='elementor-widget'>{MENU}</div><div class='elementor-widget'>{STORY}</div><div class='elementor-widget'>Call us now</div>",
        f"<div class='widget Blog'>{STORY}<div class=comments><p>{'nice ' * 90}</p></div></div>",
        f"{MENU}<div class='post category-social'>{STORY}</div>",
        f"<body><nav>{MENU}{STORY}",
        f"<body><button class=x>{MENU}{STORY}<button>Go</button>",
        f"<body><div>{STORY}</div><article><h2>Another story</h2><p>{'tease ' * 12}</p></article>",
        f"<article>{STORY}</article><div class=comments><p>{'blah ' * 900}</p></div>",
        f"<div>{STORY}</div><form><p>{'consent ' * 60}</p></form>",
        STORY.replace("</h1>", "</h1><div>Posted by admin</div>") + "<div>Copyright 2024 All rights reserved</div>",
    ],
)
def test_articles_in_wrappers_and_beside_other_text(page):
    assert web_blocks.main_text(page) == STORY_TEXT


def test_tree_decides_by_words_and_neighbours():
    def used(node):
        return {node[0]} | used(node[2]) | used(node[3]) if len(node) > 1 else set()

    assert {0, 1} <= used(web_blocks.article_tree()) and used(web_blocks.article_tree()) & {2, 4}
    assert web_blocks.main_text("<div>" + "word " * 50 + "</div><div>Yes.</div><div>" + "word " * 50 + "</div><div>Call us</div>").count("\n") == 2


def test_empty_tables(spark):
    docs = documents(spark, [], odd=False)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [similar_documents(docs), shard_documents(docs), pack(docs), token_lengths(docs), judge_texts(docs, labels), find_benchmark(docs, benchmark)]
    results += [score_quality(docs, fit_quality(docs, labels)), score_toxicity(docs, fit_toxicity(docs, labels))]
    assert all(r.isEmpty() for r in results)
