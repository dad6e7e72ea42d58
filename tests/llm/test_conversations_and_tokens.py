"""Shared conversation openings, token alignment and toxicity against plain versions on made-up rows."""

import bisect
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from rosterkit.llm import alignment, conversation_trie, toxicity

TURNS = "conv_id long, turn long, role string, text string, key_a string"


def plain_trie(rows, ids=()):
    conversations = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members, children, below = defaultdict(list), defaultdict(set), {}
    for c, turns in whole.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    out = []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below[k] for k in children[node]]
        below[node] = (len(members[node]) - 1) * words + sum(s for s, _ in parts), sum(n for _, n in parts) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                    below[node][1], below[node][0], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def test_trie_matches_plain_version(spark):
    draw = random.Random(3)
    rows = []
    for conv in [*range(-5, 120), 9000, 2**40]:
        for turn in range(draw.choice([1, 2, 2, 3, 6])):
            rows.append((conv, turn or None, draw.choice(["user", "assistant", None]), draw.choice(["hi", "a b  c", "", None, "long " * 3000]), "x"))
    rows += [r for r in rows if r[0] % 9 == 0]  # repeated rows are turns of their own
    rows += [(None, 1, "user", "nobody's turn", "x")]
    got = conversation_trie.build_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(7,), (500,), (500,)], "conv_id long"))
    assert sorted(map(tuple, got.collect())) == plain_trie(rows, [7, 500])


def test_trie_of_identical_conversations_and_of_nothing(spark):
    rows = [(c, t, "user", f"same {t}", None) for c in range(9000) for t in (1, 2)]
    got = conversation_trie.build_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(map(tuple, got)) == plain_trie(rows)
    assert conversation_trie.build_trie(spark.createDataFrame([], TURNS)).count() == 0


def _files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_file, b_file = _files()
    a_tool, b_tool = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_tool.encode_special_tokens = True
    symbols = alignment.byte_of_symbol()

    def spans(ids, to_bytes):
        out, at = [], 0
        for i in ids:
            out.append((at, at + len(to_bytes(i)), i))
            at = out[-1][1]
        return out, b"".join(map(to_bytes, ids))

    found = []
    for doc, text, _ in rows:
        a, whole_a = spans(a_tool.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(symbols[c] for c in a_tool.id_to_token(i)))
        b, whole_b = spans(b_tool.encode(text or ""), lambda i: bytes([int(b_tool.id_to_piece(i)[3:5], 16)]) if b_tool.is_byte(i) else b_tool.id_to_piece(i).replace("▁", " ").encode())
        if not text or not whole_a == whole_b == (" " + text).encode():
            found.append((doc, [], [], [], []))
            continue
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        found.append((doc, a, b, cuts, [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]))
    docs = Counter(pair for *_, links in found for pair in set(links))
    top = defaultdict(int)
    for (i, _), n in docs.items():
        top[i] = max(top[i], n)
    out = []
    for doc, a, b, cuts, links in found:
        groups = [["", ""] for _ in cuts]
        for side, tokens in enumerate((a, b)):
            for _, e, i in tokens:
                groups[bisect.bisect_left(cuts, e)][side] += f",{i}"
        text = ";".join(f"{x[1:]}|{y[1:]}" for x, y in groups)
        out.append((doc, len(a), len(b), len(cuts), len(links), sum(docs[x] == top[x[0]] for x in links), sum(docs[x] for x in links),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out)


def test_alignment_matches_plain_version(spark):
    texts = ["The cat sat.", "The cat sat.", "naïve café 東京 🙂", "two  spaces", "line\nbreak", "<|endoftext|> and <s>", "▁", "", None, " ", "ﬁne", "word " * 2000 + "end",
             "unbelievable antidisestablishmentarianism", "a", "1234567 89,10"]
    rows = [(i, t, "x") for i, t in enumerate(texts * 2)] + [(0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    assert sorted(map(tuple, alignment.align_documents(docs, *_files()).collect())) == plain_alignment(rows)
    assert alignment.align_documents(docs.limit(0), *_files()).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_allows():
    draw = random.Random(5)
    word = lambda low, high: "".join(draw.choice("abc") for _ in range(draw.randint(low, high)))
    terms = [toxicity.Term(t, i % 3 == 0) for i, t in enumerate(sorted({word(3, 10) for _ in range(12)}))]
    automaton = toxicity.LexiconAutomaton(terms)
    for _ in range(4000):
        w = word(1, 12)
        found = []
        for i, (term, stem) in enumerate(terms):
            edits = min(_edits(w[:n], term) for n in range(len(w))) if stem else _edits(w, term)
            if edits <= toxicity.allowed_edits(term):
                found.append((edits, i))
        assert automaton.find(w) == min(found, default=None), w


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts: half of them insult with two invented words."""
    draw = random.Random(8)
    filler = lambda: [f"{draw.choice('bdfgk')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.choice('aeiou')}" for _ in range(60)]
    rows = []
    for i in range(400):
        words = filler()
        if i % 2:
            for at in draw.sample(range(60), 4):
                words[at] = draw.choice(["zorkwad", "plimphead"])
        rows.append((i, " ".join(words), i % 2, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, weight string")
    return toxicity.learn(docs.drop("label"), docs.drop("text")), " ".join(filler())


def test_toxic_texts_score_high_despite_typing_errors(spark, insults):
    model, clean = insults
    texts = [f"{clean} you zorkwad, you plimphead zorkwad", f"{clean} you zorkwat, you plimphaed zorkwwad", clean,
             f'{clean} they wrote "zorkwad" there', "", None, f"{clean} " * 3000, clean]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = dict(docs.select("doc_id", toxicity.toxicity_of("text", model).alias("s")).collect())
    assert got[0] > 0.9 and got[1] > 0.7
    assert max(got[i] for i in (2, 3, 4, 5, 6)) < 0.5 and got[2] == got[7] and got[4] == got[5]
    assert docs.limit(0).select(toxicity.toxicity_of("text", model)).count() == 0


def test_unlabelled_texts_give_a_model_without_terms(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, None, 1)], "doc_id long, text string, label int")
    model = toxicity.learn(docs, docs)
    assert model.terms == [] and 0 <= model.score(3, Counter()) <= 1


def test_pipeline_stages_keep_repeated_rows_apart(spark):
    # Made-up texts; documents 0 to 4 have three rows each, 100 to 102 are copies.
    rows = [(i, f"Text number {i} with words w{i * 7 % 50} w{i * 3 % 41} w{i % 13} and so on until the end", "en", f"s{i % 2}", 1) for i in range(40)]
    rows += [(100 + i, "The same long text that several documents share word by word without any change", "en", "s1", 1) for i in range(3)]
    rows += [(200, None, "en", None, 0), (201, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows + rows[:5] * 2, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [*range(40), 100, 200, 201]
    mixed = Counter(r.doc_id for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert all(n % 3 == 0 and n <= 9 for i, n in mixed.items() if i < 5) and all(n <= 3 for i, n in mixed.items() if i >= 5)
