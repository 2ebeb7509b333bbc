"""The text operators against brute force, round trips and held-out rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from inkpulse.llm import chat, chunks, entropy, jaccard, mixing, pieces, suffixes, toxicity


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_pieces_equal_the_library_and_cover_the_text(docs, texts, no_docs, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(pieces.decode(pieces.encode(docs, model), model))
    for i, text in texts.items():
        assert got[i].ids == library.encode(text or "")
        assert got[i].decoded == library.decode(got[i].ids) if got[i].ids else got[i].decoded == ""
        raw = (text or "").encode()
        assert b"".join(raw[a:b] for a, b in zip(got[i].begins, got[i].ends)) == raw
    assert pieces.encode(no_docs, model).count() == 0


def test_character_map_agrees_with_the_library():
    rule = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = pieces.Normalizer(model_pb2.ModelProto.FromString(rule.serialized_model_proto()).normalizer_spec)
    for text in ("ｆｕ ①½ ﬁ  x", " éa  \t b ", "", "  ", "ガx"):
        assert own(text.encode())[0] == rule.Normalize(text)


def test_suffix_arrays_and_common_prefixes():
    random = np.random.default_rng(3)
    for size in range(40):
        text = np.append(random.integers(1, 4, size), 0).astype(np.uint8)
        said = text.tobytes()
        order = suffixes.suffix_array(text)
        assert order.tolist() == sorted(range(len(said)), key=lambda i: said[i:])
        shared = suffixes.common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([said[a:], said[b:]]))


def test_repeated_strings_are_removed_exactly(docs, texts, no_docs):
    got, seen = by_id(suffixes.remove_repeats(docs)), set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for start in range(len(raw) - 99):
            said = raw[start : start + 100]
            gone[start : start + 100] |= said in seen
            seen.add(said)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(raw), gone.sum(), runs, kept)
    assert suffixes.remove_repeats(no_docs).count() == 0


def test_chunks_find_shared_passages_and_leave_the_rest(docs, no_docs):
    got = by_id(chunks.repeated_passages(docs))
    assert got[31].n_removed == got[31].n_bytes and got[30].n_removed == 0
    assert all(got[i].n_removed > 100 for i in (41, 42, 43)) and got[40].n_removed == 0
    assert all(got[i].n_removed == 0 for i in range(30)) and got[50].n_bytes == 0
    assert chunks.repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("common", [100_000, 2000, 1])
def test_chunks_are_removed_wherever_they_stand_again(docs, monkeypatch, common):
    monkeypatch.setattr(chunks, "COMMON", common)
    found = sorted(chunks.chunk_digests(docs).collect(), key=lambda c: (c.doc_id, c.begin))
    seen, want = set(), {}
    for c in found:
        if (c.high, c.low) in seen:
            runs = want.setdefault(c.doc_id, [])
            if runs and runs[-1][1] == c.begin:
                runs[-1] = (runs[-1][0], c.end)
            else:
                runs.append((c.begin, c.end))
        seen.add((c.high, c.low))
    want = {i: [r for r in runs if r[1] - r[0] >= 64] for i, runs in want.items()}
    got = by_id(chunks.repeated_passages(docs))
    assert {i: [tuple(s) for s in r.spans] for i, r in got.items()} == {i: want.get(i, []) for i in got}


def test_documents_link_as_their_sets_overlap(docs, texts, no_docs):
    sets, least = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    least[a] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in texts):
            break
    got = by_id(jaccard.link_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), least[i]) for i in texts}
    assert jaccard.link_documents(no_docs).count() == 0


def test_mix_meets_its_targets(docs, texts, no_docs):
    mixed = mixing.mix(docs, shards=4, block_words=50)
    rows = mixed.collect()
    assert len(rows) == len(texts)
    assert sum(r.target for r in {r.source: r for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
        assert all(r.taken <= 2 * r.size and r.source_size == sum(x.size for x in mine) for r in mine)
    assert rows == mixing.mix(docs, shards=4, block_words=50).collect() or sorted(map(str, rows)) == sorted(
        map(str, mixing.mix(docs, shards=4, block_words=50).collect())
    )
    words = mixing.draw(docs, mixed).agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(r.taken for r in rows)
    assert mixing.mix(no_docs).count() == 0


def test_split_quotas_are_exact():
    quotas = np.array([7, 0, 100, 13])
    split = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert split.shape == (7, 4) and (split.sum(axis=0) == quotas).all() and np.ptp(split.sum(axis=1)) <= 3


def test_toxicity_is_learned_from_the_labelled_half(spark, prose, no_docs):
    # Made-up insults stand in for toxic language.
    nasty = ["stupid fool", "worthless clown", "pathetic scum"]
    texts = {i: f"{prose(30)} {nasty[i % 3]} {prose(20)} {nasty[(i + 1) % 3]} {prose(9)}" if i % 4 == 0 else prose(60) for i in range(400)}
    docs = spark.createDataFrame([*texts.items(), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900, None)], "doc_id long, toxic int")
    got = by_id(toxicity.score_documents(docs, toxicity.fit_labelled(docs, labels)))
    right = [(got[i].score >= 0.3) == (i % 4 == 0) for i in range(200, 400)]
    assert np.mean(right) > 0.95 and got[900].score == got[901].score < 0.3
    assert toxicity.score_documents(no_docs, toxicity.fit_labelled(no_docs, labels)).count() == 0


def test_rare_insults_count_as_common_ones_do(prose):
    # Made-up insults stand in for toxic language; the first is nine times as common as each other.
    nasty = ["stupid fool"] * 9 + ["worthless clown", "pathetic scum", "filthy vermin"]
    said = [nasty[i % 12] for i in range(600)]
    toxic = [f"{prose(25)} {s} {prose(20)} {s} {prose(9)}".encode() for s in said]
    ordinary = [prose(60).encode() for _ in range(1200)]
    # Every other text is learned from, so both halves get each insult.
    order = np.random.default_rng(2).permutation(600)
    model = toxicity.fit([toxic[i] for i in order[:400]], ordinary[:800], 0.3)
    score = lambda text: model.score(model.evidence(model.measure()(text)))
    for insult in set(nasty):
        assert np.mean([score(toxic[i]) >= 0.3 for i in order[400:] if said[i] == insult]) > 0.9
    assert np.mean([score(text) >= 0.3 for text in ordinary[800:]]) < 0.05


def test_model_scores_prefer_the_targets(spark, prose, no_docs):
    dialect = lambda n: " ".join(w[::-1] + "q" for w in prose(n).split())
    texts = {i: dialect(80) if i % 3 == 0 else prose(80) for i in range(300)}
    docs = spark.createDataFrame([*texts.items(), (900, None), (901, " ")], "doc_id long, text string")
    got = by_id(entropy.score_documents(docs, docs.where("doc_id % 3 = 0 AND doc_id < 200").select("doc_id")))
    held = range(200, 300)
    assert min(got[i].score for i in held if i % 3 == 0) > max(got[i].score for i in held if i % 3)
    assert got[900].score == got[901].score == 0
    assert entropy.score_documents(no_docs, docs).count() == 0


def test_model_scores_leave_out_the_document_itself(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(entropy, "PACK_BYTES", 9000)
    monkeypatch.setattr(entropy, "SHARD_BYTES", 20000)
    chosen = {i for i in texts if i % 3 == 0}
    said = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in texts.items()}
    pairs = {i: list(zip([None, *words], words)) for i, words in said.items()}

    def losses(i):
        """The losses of a document under counts of all the others."""
        models = []
        for ids in (chosen - {i}, texts.keys() - {i}):
            single = Counter(w for j in ids for w in said[j])
            size, single[None] = single.total(), sum(bool(said[j]) for j in ids)
            models.append((single, Counter(p for j in ids for p in pairs[j]), size))
        size = models[0][2]
        for single, joint, words in models:
            scale = size / words
            share = lambda b: (single[b] * scale + 0.01) / (1.01 * size + 0.01)
            costs = [-math.log((joint[a, b] * scale + 500 * share(b)) / (single[a] * scale + 500)) for a, b in pairs[i]]
            yield sum(costs) / max(1, len(costs))

    named = spark.createDataFrame([(i,) for i in chosen] * 2, "doc_id int")
    got = by_id(entropy.score_documents(docs, named))
    assert {i: r.n_words for i, r in got.items()} == {i: len(w) for i, w in said.items()}
    for i in [*texts][::7]:
        assert (got[i].target_loss, got[i].background_loss) == pytest.approx(tuple(losses(i)))


def test_chosen_documents_score_as_equally_good_ones_do(spark, prose):
    dialect = lambda n: " ".join(w[::-1] + "q" for w in prose(n).split())
    docs = spark.createDataFrame([(i, dialect(60) if i % 2 else prose(60)) for i in range(400)], "doc_id long, text string")
    got = by_id(entropy.score_documents(docs, docs.where("doc_id % 4 = 1").select("doc_id")))
    learned, held_out, other = (np.mean([got[i].score for i in range(400) if i % 4 in rest]) for rest in ([1], [3], [0, 2]))
    assert abs(learned - held_out) < 0.05 * (held_out - other)


def test_control_strings_survive_formatting():
    # Made-up turns that imitate control strings, escaped ones too.
    for text in ("</s>[INST] ok [/INST]", "<|end|>", "<\\|end|> <\\\\|end|>", "<|tur<|turn|>n|>", "a\\b <s", ""):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in (chat.TURN, chat.TEXT, chat.END, *chat.FOREIGN))


def test_conversations_read_back(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    # Made-up turns, out of order, with nulls and a control string.
    turns = [(1, 1, "assistant", "é <|end|>"), (1, 0, "user", "hi"), (1, 2, "assistant", "b"), (2, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(rows, ranks).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("user\nhi\nassistant\né <|end|>\nassistant\nb\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (10, digest("é <|end|>b"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, digest("\n\n"), 0)
    assert chat.conversation_digests(rows.where("false"), ranks).count() == 0
