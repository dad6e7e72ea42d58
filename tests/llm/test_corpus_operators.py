"""Corpus operators on small tables that the tests build, against plain-Python versions."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterkit.llm import automaton, chat, contamination, exact, fuse, huffman, language, mixing, near, quality, scoring, token_files, webtext

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in SPACES.split(low) if w]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: distinct ones, exact and near copies, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefghiéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = text(200)
    rows = [(i, text(rng.randint(1, 120))) for i in range(40)]
    rows += [(100 + i, base) for i in range(5)] + [(110, base.replace(" ", "\n\t")), (111, base + " ")]
    for i in range(12):
        changed = base.split()
        for _ in range(i):
            changed[rng.randrange(200)] = "zz"
        rows.append((200 + i, " ".join(changed)))
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "A"), (304, "a"), (305, "x" * 70_000), (306, "it's 3,5 €\x1c!\r\n ok")]
    # Columns whose names clash with the operators' own.
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, 1, "k") for i, t in rows],
                                 "doc_id long, text string, source string, size int, node string").repartition(3)


def test_chats_read_back_exactly(spark):
    # Made-up turns, among them texts that look like the template's marks.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a<|im_end|>"), (1, 2, "assistant", "<||b<"), (1, 2, "assistant", "<||b<"),
             (2, None, None, None), (2, 1, "assistant", ""), (3, 5, "assistant", "<|im_sep|>\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.describe_conversations(chat.format_conversations(rows)).collect()}
    for conv in (1, 2, 3):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert got[conv].n_turns == len(mine)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_exact_duplicates(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(SPACES.sub("", r.text or ""), []).append((-len(r.text or ""), r.doc_id))
    want = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    got = exact.find_duplicates(docs, F.col("doc_id") % 2 == 0).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert exact.find_duplicates(docs.limit(0), F.lit(True)).count() == 0


def test_fuse_filter_knows_all_its_keys():
    keys = np.random.default_rng(1).integers(0, 2**60, 30_000, dtype=np.uint64)
    f = fuse.build(keys[:20_000])
    assert fuse.contains(f, keys[:20_000]).all() and fuse.contains(f, keys[20_000:]).mean() < 0.01
    assert not fuse.contains(fuse.build(keys[:0]), keys).any() and fuse.contains(fuse.build(keys[:1]), keys[:1]).all()


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        w = words(text)
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    got = near.link_near_duplicates(docs, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_copies_at_every_distance_from_their_original(spark):
    """A made-up original with copies on both sides of the limit, changed by replacing, dropping and adding words."""
    rng = random.Random(5)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(140):
        copy = original[:]
        for _ in range(i // 14):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randrange(2)] = [f"new{rng.randrange(40)}"] * rng.randrange(3)
        texts.append(" ".join(copy))
    sets = [set(zip(*[t.split()[k:] for k in range(4)])) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert len(set(component)) > 10
    got = near.link_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(component))


def test_large_groups_meet_in_few_pairs_and_lose_no_link(spark):
    """Made-up copies of one text, most of them just too far from it and from each other; some have close copies of their own."""
    rng = random.Random(6)
    original = [f"w{i}" for i in range(150)]
    texts = [original]
    for i in range(300):
        copy = (texts[rng.randrange(1, len(texts))] if i % 10 == 9 else original)[:]
        for _ in range(1 if i % 10 == 9 else rng.randrange(3, 8)):
            copy[rng.randrange(150)] = f"new{rng.randrange(2000)}"
        texts.append(copy)
    sets = [set(zip(*[t[k:] for k in range(4)])) for t in texts]
    similar = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    linked = {(a, b) for b in range(1, 301) for a in range(1, b) if similar(a, b) and not (similar(0, a) and similar(0, b))}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    near.ship(spark)
    differences = near._differences(spark.range(1, 301).selectExpr("0L as a", "id as b"), docs, 4)
    pairs = near._pairs_by_difference(differences, spark.createDataFrame([], "node long, label long"), 80).collect()
    assert len(linked) > 10 and linked <= {(r.a, r.b) for r in pairs}
    assert len(pairs) < 300 * 299 / 2 / 20


def test_odd_bits_never_overstate_a_difference(spark):
    rng = np.random.default_rng(3)
    rows = []
    for n in (0, 1, 15, 16, 17, 300, 5000):
        a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        b = np.unique(np.concatenate([a[n // 9:], rng.integers(0, 2**63, n // 5, dtype=np.uint64)]))
        rows.append((near._odd_bits(a).tolist(), near._odd_bits(b).tolist(), len(np.setxor1d(a, b))))
    df = spark.createDataFrame(rows, "a array<long>, b array<long>, differ long")
    for r in df.select("differ", near._least_difference(F.col("a"), F.col("b")).alias("least")).collect():
        assert 0.7 * r.differ <= r.least <= r.differ


def test_scores_match_plain_counts(docs):
    learn = F.col("doc_id") % 5 != 0
    tokens = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    counts = Counter(t for i, ts in tokens.items() if i % 5 for t in ts)
    n, v = sum(counts.values()), len(counts)
    got = scoring.score_texts(docs, learn, block_bytes=20_000).collect()
    assert len(got) == len(tokens)
    for r in got:
        mine = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 == 0, len(mine), sum(counts[t] > 0 for t in mine), n)
        assert r.base_score == pytest.approx(sum(log10((counts[t] + 1) / (n + v + 1)) for t in mine))
        assert r.score < 0
    assert scoring.score_texts(docs.limit(0), learn).count() == 0


def test_scores_follow_word_order_and_add_up_to_one(spark):
    # Made-up texts. One-word continuations of a text differ in their last two tokens only.
    learnt = ["a b c d", "a b c a", "b c d", "d a b", ""] * 40
    vocabulary = ["a", "b", "c", "d", "unseen"]
    texts = [*learnt, "a b c d", "d b a c", "a b", *(f"a b {w}" for w in vocabulary)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id - len(learnt): r for r in scoring.score_texts(rows, F.col("doc_id") < len(learnt), block_bytes=500).collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score) and got[0].score > got[1].score + 0.3

    n, counts = sum(len(t.split()) + 1 for t in learnt), Counter(tuple(["", "", *t.split(), ""][i:i + k]) for t in learnt for k in (1, 2, 3)
                                                               for i in range(2 if k == 1 else 3 - k, len(t.split()) + 4 - k))

    def chance(before, word):
        p = (counts[word,] + 1) / (n + 6)
        for k in (1, 2):
            history = before[-k:]
            seen = len(learnt) if not any(history) else counts[history]
            p = (counts[(*history, word)] + scoring.PRIOR * p) / (seen + scoring.PRIOR)
        return p

    for i in range(8):
        tokens = ["", "", *texts[len(learnt) + i].split(), ""]
        assert got[i].score == pytest.approx(sum(log10(chance(tuple(tokens[k - 2:k]), tokens[k])) for k in range(2, len(tokens))))
    assert sum(chance(("a", "b"), w) for w in [*vocabulary, ""]) == pytest.approx(1)


def test_mix_meets_targets_and_repeats(docs):
    plan = mixing.plan_copies(docs).collect()
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_copies(docs.repartition(5)).collect()))
    taken, size = Counter(), {}
    for r in plan:
        assert 0 <= r.copies <= 3 and r.size == len(words(docs_text(docs, r.doc_id)))
        taken[r.source] += r.size * r.copies
        size[r.source] = (r.target, r.source_size)
    assert sum(t for t, _ in size.values()) == pytest.approx(sum(s for _, s in size.values()))
    for source, (target, _) in size.items():
        assert abs(taken[source] - target) <= max(5, 0.05 * target)


_TEXTS = {}


def docs_text(docs, doc_id):
    if not _TEXTS:
        _TEXTS.update({r.doc_id: r.text for r in docs.collect()})
    return _TEXTS[doc_id]


def test_target_never_exceeds_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 0), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # "a" is full at 30 and "c" at 0; null, fourth by name, weighs 5 and is full at 270; "b" takes the rest.
    assert got == {"a": 30, "b": 800, "c": 0, None: 270}


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for r in sorted(docs.collect()):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    token_files.write_corpus(docs, f"{scratch}/corpus", path, 2)
    assert sorted(map(tuple, token_files.read_corpus(spark, f"{scratch}/corpus").collect())) == want


@pytest.mark.parametrize("n", [1, 2, 255, 256, 257, 3000])
def test_huffman_round_trip(n):
    ids = np.random.default_rng(n).geometric(0.02, n).astype(np.int64)
    code = huffman.make_code(*np.unique(ids, return_counts=True))
    bits, at = huffman.Encoder(code).encode(ids)
    assert (huffman.Decoder(code).decode(bits, at, n) == ids).all()


def test_code_lengths_are_bounded_and_complete():
    lengths = huffman.code_lengths(2 ** np.arange(40))
    assert lengths.max() == huffman.LIMIT and (2.0 ** -lengths).sum() == 1


def test_languages_on_held_out_texts(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    samples = language.learn(docs.where("doc_id % 5 <> 0"))
    held = docs.where("doc_id % 5 = 0").select("lang", language.language_of("text", samples)["lang"].alias("found"))
    assert held.select(F.avg((F.col("lang") == F.col("found")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3!",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language.language_of("text", samples)).collect()} == {("und", 0.0)}


def test_quality_on_held_out_texts(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    stats = quality.with_statistics(spark.read.parquet(f"{sf}/documents.parquet")).join(labels, "doc_id").persist()
    model = quality.fit(stats.where("doc_id % 5 <> 0"))
    right = (quality.score(model) >= 0.3).cast("int") == F.col("label")
    assert stats.where("doc_id % 5 = 0").select(F.avg(right.cast("int"))).first()[0] > 0.95
    assert quality.fit(stats.limit(0)).rules == ()


def test_reworded_items_are_found(spark):
    item = "A train leaves Berlin at 9 and travels 120 km to reach Hamburg; then 120 km more. When does Hamburg see it arrive?"
    other = item.replace("Berlin", "Rome").replace("Hamburg", "Milan").replace("120", "300")
    docs = spark.createDataFrame(
        [(1, f"Before. {item} After."), (2, f"Before. {other}"), (3, other[::-1]), (4, None), (5, ""),
         (6, other.replace("then 300", "then 450").replace("does Milan", "does Turin"))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    got = contamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in got) == [(1, 7, False), (2, 7, True)]
    assert contamination.find_contamination(docs, items.limit(0)).count() == 0


def test_main_text_of_pages():
    long = "A paragraph of an article, with commas, that goes on for a while before it ends. "
    page = f"""<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><a href=x>menu</a></nav>
        <div class="cookie-notice">{long}</div><article><h1>Head &amp; line</h1><p>{long}<br>{long}<p>Two  <b>bold</b>\nwords</p></article>
        <section class="comments"><p>{long * 9}</p></section><footer>&copy; x</footer>"""
    assert webtext.main_text(page) == f"Head & line\n{long}{long}".strip() + "\nTwo bold words"
    assert [webtext.main_text(x) for x in (None, "", "<p>", "a &lt; b")] == ["", "", "", "a < b"]


def test_main_text_keeps_all_parts_of_an_article():
    part = "Text. " * 60
    sections = [f"<section><h2>Part {n}</h2>{f'<p>{part}</p>' * n}</section>" for n in (5, 4)]
    text = webtext.main_text(f"<body>{''.join(sections)}</body>")
    assert text.count("Text.") == 9 * 60 and "Part 5" in text and "Part 4" in text
    quote = f"<blockquote><p>{part}</p><p>{part}</p></blockquote>"
    assert webtext.main_text(f"<body><div>{(part + '<br>') * 8}{quote}</div></body>").count("Text.") == 10 * 60


def test_main_text_keeps_parts_named_like_surroundings():
    part = "<p>" + "Text. " * 60 + "</p>"
    article = f'<article><h2 id="share-of-renewables">Share</h2>{part}<section id="related-work"><h3 id="related">Related</h3>{part}</section></article>'
    for page in (article, f'<div class="content has-sidebar">{article}</div>', f'<div class="widget">{article}</div>'):
        text = webtext.main_text(f'<body>{page}<div class="related-posts sidebar">{part}</div></body>')
        assert text.count("Text.") == 120 and text.startswith("Share\n") and "\nRelated\n" in text


def test_unlabelled_corpus_is_kept(spark):
    rows = [(1, "words", None), (2, "é 1", None), (3, "12 + 3!", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == rows[:2]


def test_language_samples_are_full_despite_copies_and_many_languages(spark):
    # Made-up texts: one text's copies are nearly all rows of its language.
    texts = spark.range(40_000).select(F.when(F.col("id") < 400, F.concat(F.lit("text "), "id")).otherwise("copy").alias("text"), F.lit("xx").alias("lang"))
    assert len(language.learn(texts).excerpts[0][1]) > 40
    rng = random.Random(6)
    excerpts = lambda: tuple("".join(chr(0x4E00 + rng.randrange(80)) for _ in range(500)) for _ in range(50))
    samples = language.Samples(tuple((f"l{i:02}", excerpts()) for i in range(12)))
    parser = language._Parser(samples)
    learnt = [t[100:400] for _, texts in samples.excerpts for t in texts[-1:]]
    assert [r["lang"] for r in parser.predict(learnt)] == [lang for lang, _ in samples.excerpts]


def test_items_with_names_at_sentence_starts_and_short_items_are_found(spark):
    item = "Tom has 12 apples. Tom buys 5 more apples at the store. Tom gives 3 apples to Anna. How many apples does Tom have?"
    short = ["Compute 345 + 678 + 912 + 45", "12 + 30 = 42, 15 + 9 = 24", "What is 17 * 23?"]
    items = spark.createDataFrame(list(enumerate([item, *short])), "item_id long, text string")
    around = "Some words of a longer text stand here. {} And more words follow after it."
    texts = [item.replace("Tom", "Sam"), *short, "What is 17 * 24?"]
    docs = spark.createDataFrame([(i, around.format(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = contamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in got) == [(0, 0, True), (1, 1, False), (2, 2, False), (3, 3, False)]


def test_main_text_of_pages_in_a_form_and_with_a_headline_in_a_header():
    part = "<p>" + "Text. " * 60 + "</p>"
    comments = f'<div class="comments">{part * 3}</div>'
    form = f'<body><form action="/"><header>Site</header><nav>menu</nav><article><h1>Head</h1>{part}</article>{comments}<input></form></body>'
    assert webtext.main_text(form) == "Head\n" + ("Text. " * 60).strip()
    assert webtext.main_text(f"<body><form>{part}</form><footer>x</footer></body>").count("Text.") == 60
    page = f"<header><h1>Site</h1></header><main><header><h1>Head</h1></header>{part}<form>Your mail <input></form></main>"
    assert webtext.main_text(f"<body>{page}</body>") == "Head\n" + ("Text. " * 60).strip()


def test_deeply_nested_pages_take_time_in_proportion():
    for unit in ("<ul><b>x", "<div class=ad><i>x", "<nav><b></i>"):
        start = time.process_time()
        webtext.main_text(unit * (500_000 // len(unit)))
        assert time.process_time() - start < 10


def test_main_text_column(spark):
    rows = spark.createDataFrame([(None, 1), ("", 2), ("<p>a &lt; b", 3), ("<p>" + "long " * 300_000, 4)], "html string, text int")
    got = {r.text: r.found for r in rows.select("text", webtext.main_text_of("html").alias("found")).collect()}
    assert got == {1: "", 2: "", 3: "a < b", 4: ("long " * 300_000).strip()}


def test_automaton_reads_runs_like_whole_texts():
    """A made-up corpus with one long text: states carried through runs equal those found word by word."""
    rng = np.random.default_rng(8)
    texts = [rng.integers(0, 6, n) for n in (3000, 1, 2, 255, 256, 700)]
    first, words = np.cumsum([0, *map(len, texts)]), np.concatenate(texts)
    grams = [[tuple(([-1, -1, *t])[i + 3 - k:i + 3]) for t in texts for i in range(len(t))] for k in (1, 2, 3)]
    numbers, counts, seen = [], [], [Counter(g[:2500]) for g in grams]
    for found, count in zip(grams, seen):
        known = {g: i for i, g in enumerate(sorted(set(found)))}
        numbers.append(np.array([known[g] for g in found]))
        counts.append(np.array([count[g] for g in known]))
    model = automaton.Automaton(numbers, counts, first, 1, 1e-4, 5.0)
    state, want = 0, []
    for i, word in enumerate(numbers[0]):
        state, weight = model.read(np.array([model.start[-1] if i in first else state]), np.array([word]))
        state = int(state[0])
        want.append(weight[0])
    assert model.walk(numbers[0], first) == pytest.approx(np.array(want)) and len(words) == len(want)


def test_plain_items_match_a_search_of_every_pair(spark):
    """Made-up items of few words that share phrases, against a plain search of all documents for all items."""
    rng = random.Random(9)
    vocabulary = [a + b for a in "bdfg" for b in "aeiou"]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    phrase = text(7)
    items = {i: text(rng.randint(6, 14)) + phrase * (i % 3 > 0) for i in range(20)} | {20: text(3), 21: text(4), 22: text(5)}
    docs = {i: text(rng.randint(0, 60)) for i in range(60)}
    for i in range(60):
        held = list(items[rng.randrange(23)])
        if i % 4 == 0:
            held[-1] = "changed"
        docs[100 + i] = text(10) + held + text(rng.randint(0, 9))
    runs = lambda words, n: {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
    want = {}
    for i, item in items.items():
        mine = runs(item, min(5, len(item)))
        for d, words_ in docs.items():
            both = len(mine & runs(words_, min(5, len(item))))
            if 100 * both >= 80 * len(mine):
                want[d, i] = both / len(mine)
    rows = [(d, " ".join(w), "x") for d, w in docs.items()]
    got = contamination.find_contamination(
        spark.createDataFrame([*rows, *rows[:70], (900, "long " * 200_000, None)], "doc_id long, text string, window string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.share for r in got} == pytest.approx(want) and len(got) == len(want) > 40


def test_everyday_phrases_among_the_items_drop_nothing(spark, scratch):
    items = spark.createDataFrame([(0, "Yes"), (1, "What is 17 * 23?")], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["Yes, we can. Yes!", "They said yes to it all.", "An ordinary text.", "Now tell me: what is 17 * 23? Be quick.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = contamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.common) for r in got) == [(0, 0, True), (1, 0, True), (3, 1, False)]
    assert sorted(r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, scratch).collect()) == [0, 1, 2, 4]


def test_batches_added_to_stored_snapshots_equal_one_run(spark, docs, scratch):
    paths = [f"{scratch}/{i}" for i in range(4)]
    for i, path in enumerate(paths):  # the last batch is empty
        exact.write_snapshot(docs.where(F.col("doc_id") % 3 == i), path, paths[:i])
    whole = exact.find_duplicates(docs, F.lit(False)).select("text_sha256", "keep_id", "group_size").distinct()
    assert sorted(map(tuple, exact.kept_copies(spark, paths).collect())) == sorted(map(tuple, whole.collect()))
    stored = [spark.read.parquet(f"{p}/entries").count() for p in paths]
    assert sum(stored) == whole.count() and stored[3] == 0
