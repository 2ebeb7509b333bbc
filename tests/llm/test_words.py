"""Quality rules, phrases and token alignment against brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkpulse.llm import alignment, phrases, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def spoken(docs):
    """The texts in two languages and none, with one row twice."""
    lang = F.expr("CASE WHEN doc_id % 5 = 0 THEN NULL WHEN doc_id % 5 < 3 THEN 'en' ELSE 'fr' END")
    return docs.withColumn("lang", lang).union(docs.where("doc_id = 30").withColumn("lang", F.lit("en")))


def rules(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_quality_counts_equal_brute_force(spark):
    lines = ["a b c d e f g h i", "one # two", "  ", "é|日本 &", "one # two", "a b c d e f g h i j", "x\ta b c d e f g h"]
    dice = random.Random(2)
    texts = ["\n".join(dice.choices(lines, k=dice.randint(0, 9))) for _ in range(60)] + [None, "", " \n", "y " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    got = quality.judge_documents(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        found = rules(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == found
        assert row.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert not (row.kept and row.base_failed)


def test_quality_keeps_what_reads_as_its_language(spark, prose):
    """Made-up prose in which every third word is a common one; noise, shouting and bare lists go."""
    common = ["the", "of", "and", "to"]
    dice = random.Random(3)
    plain = [" ".join(dice.choice(common) if dice.random() < 0.4 else w for w in prose(150).split()) for _ in range(200)]
    odd = [plain[0].replace(" ", "### "), plain[1].upper(), prose(150)]
    rows = [(i, t, "en" if i % 2 else None) for i, t in enumerate(plain + odd)] + [(999, plain[5], "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.judge_documents(docs).where("kept").collect()}
    assert kept == set(range(200)) | {999}


def test_documents_of_rare_languages_are_held_against_their_language(spark, prose, monkeypatch):
    """Made-up prose in four languages; the verdicts don't depend on how many documents others have."""
    rows = [(i, t, [None, "", "en", "fr"][i % 4]) for i, t in enumerate([prose(60) for _ in range(80)])]
    rows += [(80 + i, t.replace(" ", " ### "), lang) for i, (_, t, lang) in enumerate(rows[:4])]
    docs = spark.createDataFrame([*rows, *((200 + i, "word " * i, "en") for i in range(40))], "doc_id long, text string, lang string")
    want = sorted(map(tuple, quality.judge_documents(docs).collect()))
    assert all(r[8] > quality.MOST_APART["classes"] and not r[7] for r in want[80:84])
    for share in (0.3, 1.1):
        monkeypatch.setattr(quality, "LEAST_SHARE", share)
        assert sorted(map(tuple, quality.judge_documents(docs).collect())) == want


def test_divergence():
    p = np.array([[1, 1, 0], [0, 0, 4], [0, 0, 0]])
    assert quality.divergence(p, np.array([0.5, 0.5, 0])).round(9).tolist() == [0, 1, 0]


def test_quality_of_no_documents(spoken):
    assert quality.judge_documents(spoken.where("false")).count() == 0


def best_phrases(rows, least, most, inside):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *q) for p, a in found.items() if len(p) == 4 for q in (p[1:3], p[2:]) if 100 * a >= inside * counts[(p[0], *q)]}
    ranked = defaultdict(list)
    for (lang, *words), a in found.items():
        if (lang, *words) not in inner:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, i, p.decode(), -a, l, r, sizes[lang], -s)
        for lang, found in ranked.items()
        for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)
    }


@pytest.mark.parametrize("burst", [1000, 5])
def test_phrases_equal_brute_force(spark, spoken, monkeypatch, burst):
    monkeypatch.setattr(phrases, "BURST", burst)
    dice = random.Random(4)
    words = ["a", "b", "c", "D", "é", "x\x1cy", "q."]
    more = [(i, "fr", " ".join(dice.choices(words, weights=[9, 5, 4, 3, 2, 1, 1], k=300))) for i in range(20)]
    docs = spoken.select("doc_id", "lang", "text").union(spark.createDataFrame(more, "doc_id long, lang string, text string"))
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, most, inside in ((2, 2000, 50), (10, 15, 30)):
        got = phrases.find_phrases(docs, least, most, inside).collect()
        expected = best_phrases(rows, least, most, inside)
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert phrases.find_phrases(docs.where("false")).count() == 0


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            found.append(file.read())
    return found


def test_byte_level_ids_equal_the_library(files):
    library = Tokenizer.from_buffer(files[0])
    library.encode_special_tokens = True
    dice = random.Random(6)
    parts = ["the", " ", "  ", "\n", "'ll", "don't", "é", "日本", "123", "!?", "<|endoftext|>", " ", "🙂", "ing", "ation", "\x00", "Ab"]
    texts = ["".join(dice.choices(parts, k=dice.randint(1, 40))) for _ in range(2000)]
    got = alignment.ByteLevel(files[0]).encode([t.encode() for t in texts])
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def grouped(text, a, b):
    """Groups and links of one text, token by token."""
    one, two = a.encode([text])[0], b.encode([text])[0]
    i = j = end_one = end_two = 0
    groups, links, mine, yours = [], [], [], []
    while i < len(one) or j < len(two):
        if end_one == end_two:
            mine, yours = [one[i]], [two[j]]
            end_one, end_two, i, j = end_one + len(a.bytes[one[i]]), end_two + len(b.bytes[two[j]]), i + 1, j + 1
        elif end_one < end_two:
            mine.append(one[i])
            end_one, i = end_one + len(a.bytes[one[i]]), i + 1
        else:
            yours.append(two[j])
            end_two, j = end_two + len(b.bytes[two[j]]), j + 1
        links.append((mine[-1], yours[-1]))
        if end_one == end_two:
            groups.append(",".join(map(str, mine)) + "|" + ",".join(map(str, yours)))
    return one, two, groups, links


@pytest.mark.parametrize("range_bytes", [alignment.RANGE_BYTES, 90])
def test_alignment_equals_brute_force(spark, docs, texts, files, range_bytes):
    """Whole texts in one go, and the same ones in ranges of 90 bytes over many tasks."""
    a, b = alignment.ByteLevel(files[0]), alignment.Pieces(files[1])
    odd = {100: "a ▁ b " * 40, 101: "line\nby line\n  and\tmore, " * 30, 102: "x" * 500, 103: "<s> </s> <|endoftext|>", 104: " lead", 30: texts[30]}
    more = spark.createDataFrame([(i, t) for i, t in odd.items()], "doc_id long, text string")
    rows = [*texts.items(), *odd.items()]
    found = [(i, *grouped(b" " + t.encode(), a, b)) for i, t in rows if t and "▁" not in t]
    count = Counter(x for _, _, _, _, links in found for x in set(links))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    expected = {
        (i, len(one), len(two), len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest())
        for i, one, two, groups, links in found
    } | {(i, 0, 0, 0, 0, 0, 0, "") for i, t in rows if not t or "▁" in t}
    got = alignment.score_links(docs.select("doc_id", "text").union(more), *files, range_bytes).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected
    assert alignment.score_links(docs.where("false"), *files).count() == 0


def test_fragments_combine_in_any_tree():
    linker = alignment.Linker(9, 9)
    dice = random.Random(7)
    for _ in range(200):
        size = dice.randint(1, 30)
        a, b = (sorted({*dice.sample(range(1, size + 1), dice.randint(1, size)), size}) for _ in range(2))
        tokens = alignment.Tokens(*(np.array(x, np.int64) for x in ([dice.randrange(9) for _ in a], a, [dice.randrange(9) for _ in b], b)))
        parts, rest = [], tokens
        for end in sorted(dice.choices(range(size), k=3)):
            one, rest = rest.split(end)
            parts.append(alignment.fragment(one, linker))
        parts.append(alignment.fragment(rest, linker))
        while len(parts) > 1:
            i = dice.randrange(len(parts) - 1)
            parts[i : i + 2] = [alignment.combine(parts[i], parts[i + 1], linker)]
        got = alignment.combine(alignment.START, parts[0], linker)
        whole = alignment.combine(alignment.START, alignment.fragment(tokens, linker), linker)
        assert b"".join(got.groups) == b"".join(whole.groups) and got.n_groups == whole.n_groups == len(tokens.cuts())
        assert got.links.tolist() == whole.links.tolist() and got.times.tolist() == whole.times.tolist()
        assert not len(got.tail.a) + len(got.tail.b)
