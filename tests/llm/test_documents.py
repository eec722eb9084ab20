"""Document operators against brute force, on small and odd rows."""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimrisk.llm import byte_bpe, jobs, licenses, mixing, quality, sharding, similar_texts, token_counts
from claimrisk.llm.components import components
from claimrisk.llm.words import LOWER, powers, text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, kept string"


def _texts():
    """Made-up texts: copies, near copies, a passage that many share, junk and odd ones."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    base, passage = prose(300), prose(60)
    out = [None, "", "one", "One", "two words here", "  \n\t ", "loop " * 400, "§ é 中文 " * 8, prose(20_000)]
    for _ in range(40):
        words = base.split()
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = "edited"
        out.append(" ".join(words))
    out += [base] * 5 + [f"{prose(50)}\n{passage}" for _ in range(30)] + [prose(120) for _ in range(20)]
    return out


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "en" if i % 2 else None, "clash")
                                  for i, t in enumerate(texts)], SCHEMA).repartition(4)


def _shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_similar_texts_equal_all_pairs(docs, texts):
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    links = Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                links.update([i, j])
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    for r in similar_texts.similar_texts(docs).collect():
        assert (r.n_shingles, r.component_id, r.n_links) == (len(sets[r.doc_id]), group[r.doc_id], links[r.doc_id])


def test_blocks_of_a_large_cell_give_the_same_groups(docs, monkeypatch):
    whole = {tuple(r) for r in similar_texts.similar_texts(docs).collect()}
    monkeypatch.setattr(similar_texts, "CELL_SETS", 7)
    assert {tuple(r) for r in similar_texts.similar_texts(docs).collect()} == whole


def test_one_of_each_keeps_columns_and_drops_repeated_rows(docs):
    kept = similar_texts.one_of_each(docs.unionByName(docs))
    groups = {r.component_id for r in similar_texts.similar_texts(docs).collect()}
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 150)}


def test_quality_measures_equal_brute_force(docs, texts):
    for r in quality.quality_measures(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.base_failed and r.kept)
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and good.where("text like 'loop%'").count() == 0 and good.where("doc_id = 8").count() == 1


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = sharding.shard_documents(docs, shards=3).collect()
    by_text, shards = {}, {s: [r for r in rows if r.shard == s] for s in range(3)}
    assert len(rows) == len(texts)
    for r in rows:
        assert by_text.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
        assert r.size == 8 + len((texts[r.doc_id] or "").encode())
    for found in shards.values():
        assert sorted(r.slot for r in found) == list(range(len(found)))


def test_best_fit_takes_the_tightest_bin():
    assert sharding.pack([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], 2)
    rng = random.Random(2)
    sizes = [rng.randint(1, 400) for _ in range(3000)]
    shard = sharding.pack_evenly(sizes, 7)
    totals = [sum(s for s, b in zip(sizes, shard) if b == i) for i in range(7)]
    assert max(totals) - min(totals) <= 0.01 * max(totals)
    assert sorted(sharding.pack_evenly([1000, 1, 1, 1, 1], 3)) == [0, 1, 1, 2, 2]


def test_license_phrases_and_misspelt_notices(spark):
    cases = {  # made-up notices, some misspelt
        "Released under the MIT License.": ("mit", "mit", 1), "released undr the mit licence": ("", "mit", 0),
        "released under the bit license": ("", "", 0), "Apache License, Version 2.0": ("apache-2", "apache-2", 1),
        "under the Apache License, Version 1.1": ("", "", 0), "CC BY-NC, CC-BY-NC": ("cc-by-nc", "cc-by-nc", 2),
        "all right reserved": ("", "all-rights-reserved", 0), "": ("", "", 0)}
    table = spark.createDataFrame(list(enumerate(cases)) + [(99, None)], "doc_id int, text string")
    for r in licenses.license_notices(table).collect():
        wanted = list(cases.values())[r.doc_id] if r.doc_id < 99 else ("", "", 0)
        assert (r.base_labels, r.labels, r.n_base) == wanted, r
        assert (r.score == 0) == (r.labels == "") and (r.first_word is None) == (r.n_base == 0)


def test_misspelt_phrases_need_no_verb(spark):
    cases = {  # made-up notices, most misspelt
        "distributed under the MIT licence": "mit", "available under teh MIT license": "mit",
        "this code is under the MIT licence": "mit", "Apache Licence, Version 2.0": "apache-2",
        "shared as CC BU-NC 4.0": "cc-by-nc", "shared as CC BY-ND 4.0": "", "under the bit license": "",
        "released undr the MIT licence": "mit"}
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    found = licenses.license_notices(table).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(cases.values())
    assert [len(r.spans) for r in found] == [int(label != "") for label in cases.values()]


def test_wide_gaps_hide_no_misspelt_notice(spark):
    cases = {  # made-up notices between other text
        "available under teh" + " " * 50 + "mit license": "mit", "x\nlicensed\n\n--" + "*" * 300 + "under teh mit license!": "mit"}
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    for r in licenses.license_notices(table).collect():
        text = list(cases)[r.doc_id]
        assert r.labels == "mit" and text[r.spans[0].start:r.spans[0].end].endswith("mit license")


def test_license_phrases_equal_a_plain_search():
    """Texts of zero to six words, each alone in its block and all together."""
    rng = random.Random(9)
    vocabulary = "under the mit license apache version 2 cc by nc".split()
    texts = ["Apache License", "under the", ""] + [
        "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    texts += ["under the MIT license, " * 3, "cc by", "nc"]

    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [i for i in range(len(words)) for p in licenses.PHRASES if words[i:i + len(p.split())] == p.split()]
        return len(words), sorted(places)

    def found(texts):
        block = next(text_blocks(pa.array(texts)))
        block.data = LOWER[block.data]
        n_words, places, _ = licenses._base(block, licenses.PHRASES)
        return [(n, sorted(p)) for n, p in zip(n_words.tolist(), places)]

    assert found(texts) == [plain(t) for t in texts]
    assert [found([t])[0] for t in texts] == [plain(t) for t in texts]


def test_mix_meets_its_targets(spark):
    rows = [(i, "big" if i % 10 else None, "en" if i % 4 else "fr", 1 + i % 5) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    mixed = mixing.mix_documents(table, {"source": {"big": 0.6, None: 0.4}, "lang": {"en": 0.5, "fr": 0.5}}).collect()
    expected = Counter()
    for r in mixed:
        expected.update({("source", r.source): r.tokens * r.probability, ("lang", r.lang): r.tokens * r.probability})
    total = sum(r.tokens * r.probability for r in mixed)
    assert expected["source", "big"] / total == pytest.approx(0.6, abs=0.002)
    assert expected["lang", "fr"] / total == pytest.approx(0.5, abs=0.002)
    assert sum(r.drawn for r in mixed) == pytest.approx(sum(r.probability for r in mixed), rel=0.1)


def test_a_tiny_group_does_not_shrink_the_mix(spark):
    rows = [(i, f"s{i % 3 % 2}", "en" if i % 4 else "fr", "general" if i % 5 else "legal", 100) for i in range(4000)]
    table = spark.createDataFrame([*rows, (4000, "new", "en", "general", 1)],
                                  "doc_id long, source string, lang string, topic string, tokens long")
    mixed = mixing.mix_documents(table, budget=0.5).collect()
    assert sum(r.tokens * r.probability for r in mixed) == pytest.approx(200_000, rel=0.002)
    assert [r.probability for r in mixed if r.source == "new"] == [pytest.approx(1, abs=0.002)]
    french = sum(r.tokens * r.probability for r in mixed if r.lang == "fr") / 200_000
    assert french == pytest.approx(1 / (1 + 3 ** mixing.TARGETS["lang"]), abs=0.002)


def test_topics_count_whole_words(spark):
    cases = {  # made-up texts and addresses
        "reliability of microphones": "general", "Open LICENCE": "legal", "e-mail a.b@example.org": "contact",
        "copyright " * 100 + "https://example.org a@example.org": "legal", "call +49 170 5550100": "contact",
        "rights, see http://example.org": "legal", "1 + 1 @ home": "general", "": "general", None: "general"}
    table = spark.createDataFrame(list(cases.items()), "text string, wanted string")
    assert [r for r in table.withColumn("topic", mixing.topic("text")).collect() if r.topic != r.wanted] == []


def test_tokens_are_estimated_by_language(spark):
    # Made-up languages: one token a byte, one for two bytes, and one for five bytes of a null language.
    rates = {"aa": 1, "bb": 2, None: 5}
    rows = [(i, lang, letter * (10 * (1 + i % 7))) for i in range(900)
            for lang, letter in [(["aa", "bb", None][i % 3], "abc"[i % 3])]] + [(900, "aa", None), (901, "bb", "")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    count = F.udf(lambda t: len(t) // {"a": 1, "b": 2, "c": 5}[t[0]] if t else 0, "long")
    for r in table.select("*", mixing.tokens("text", count).alias("tokens")).collect():
        assert r.tokens == len(r.text or "") // rates[r.lang]
    none = table.limit(0)
    assert none.select(mixing.tokens("text", count)).count() == 0


def test_language_shares_of_real_tokens(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    count = token_counts.text_counter(spark, tokenizer)
    shares = (token_counts.count_tokens(docs, tokenizer).join(docs.select("doc_id", "lang", "text"), "doc_id")
              .groupBy("lang").agg(F.sum("n_tokens").alias("real"), F.sum(mixing.tokens("text", count)).alias("counted"))
              .toPandas())
    assert (shares["counted"] == shares["real"]).all() and shares["real"].gt(0).all()


def test_a_mix_weighs_every_text_by_its_own_tokens(spark):
    """Texts of one language and equal bytes may hold very different numbers of tokens."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["the people of the house " * 20, "q7#Zx9!kW2@vB4%jN8^mH5&x" * 20, "", None]  # made-up text
    docs = spark.createDataFrame([(i, "en", text) for i, text in enumerate(texts)], "doc_id long, lang string, text string")
    counted = docs.select("doc_id", mixing.tokens("text", byte_bpe.text_counter(spark, rank_file))).collect()
    encoded = byte_bpe.encode_documents(docs, rank_file).select("doc_id", "n_tokens").collect()
    assert sorted(map(tuple, counted)) == sorted(map(tuple, encoded))
    assert dict(map(tuple, counted))[1] > 2 * dict(map(tuple, counted))[0]


def test_a_mix_without_tokenizer_counts_every_text(spark, tmp_path):
    cases = {"the people, of 1999!": 6, "a" * 400: 1, "it's  x": 4, "?!? ?!?": 2, "": 0, None: 0}  # made-up texts
    rows = [(i, text, "web", "en", 0) for i, text in enumerate(cases)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.tokens for r in jobs.document_mix(spark, str(tmp_path)).collect()} == dict(enumerate(cases.values()))


def test_the_mixing_stage_needs_no_tokenizer(spark, docs, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    drawn = corpus_pipeline.source_mix(spark, docs, "")
    assert drawn.columns == docs.columns and 0 < drawn.count() <= docs.count()


def test_drawing_keeps_clashing_columns(docs):
    drawn = mixing.draw_documents(docs.withColumnRenamed("kept", "tokens"))
    assert drawn.columns == ["doc_id", "text", "source", "lang", "tokens"] and 0 < drawn.count() <= docs.count()


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (similar_texts.similar_texts(none), quality.quality_measures(none), sharding.shard_documents(none),
                  licenses.license_notices(none), mixing.draw_documents(none)):
        assert found.count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 17, 1000])
def test_powers(n):
    assert powers(12345678901234567891, n).tolist() == [pow(12345678901234567891, i, 1 << 64) for i in range(n)]
