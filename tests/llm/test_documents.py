"""Document operators on small invented rows."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockflow.llm.decontamination import benchmark_passages
from dockflow.llm.language import fit_languages, language
from dockflow.llm.packing import WordEncoder, hilbert_key, pack
from dockflow.llm.sharding import interleaved_shards
from dockflow.llm.shingle_join import near_duplicates
from dockflow.llm.toxicity import fit_toxicity, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string"
ODD = [None, "", " \n\t", "one", "!?", "a b", "é" * 3, "word " * 30_000]


def documents(spark, texts, lang="en"):
    rows = [(i, text, lang, None if i % 7 == 0 else "big" if i % 3 else f"s{i % 5}") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).withColumn("shard", F.lit("taken"))


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_are_even_and_mixed(spark):
    placed = interleaved_shards(documents(spark, ["x"] * 1003), shards=4).toPandas()
    sizes = placed.groupby("shard").size()
    assert sizes.sum() == 1003 and sizes.max() - sizes.min() <= 1
    assert all(sorted(group) == list(range(len(group))) for _, group in placed.groupby("shard")["slot"])
    by_source = placed.fillna("none").groupby(["source", "shard"]).size().unstack()
    assert (by_source.max(axis=1) - by_source.min(axis=1)).max() <= 2


def test_shards_of_nothing(spark):
    assert interleaved_shards(documents(spark, []), shards=4).count() == 0


def test_toxicity_learns_insults_and_scores_odd_texts(spark):
    """The insults are made up for the test."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choices(words, k=30)) + (" zorgblat" if i % 5 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    weights = fit_toxicity(docs, labels)
    scored = docs.where("doc_id >= 300").select("doc_id", toxicity(F.col("text"), weights).alias("score")).collect()
    assert all((row["score"] >= 0.3) == (row["doc_id"] % 5 == 0) for row in scored)
    odd = documents(spark, ODD).select(toxicity(F.col("text"), weights)).collect()
    assert all(0 <= row[0] < 0.3 for row in odd)


def test_toxicity_without_labels(spark):
    docs = documents(spark, ["a b c"])
    weights = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not weights.any() and docs.select(toxicity(F.col("text"), weights)).first()[0] == 0.5


def test_language(spark):
    english = ["the house and the garden were there", "this is what they thought of the weather"] * 5
    german = ["das haus und der garten sind schön", "ich denke nicht dass es regnen wird"] * 5
    languages = fit_languages(documents(spark, english, "en").union(documents(spark, german, "de")))
    found = documents(spark, ["they were in the garden", "der garten und das haus", *ODD[:3], "12 ?"]).orderBy("doc_id")
    found = [row[0] for row in found.select(language(F.col("text"), languages).alias("x")).select("x.lang").collect()]
    assert found == ["en", "de", "und", "und", "und", "und"]
    nothing = fit_languages(documents(spark, []))
    assert documents(spark, ["word"]).select(language(F.col("text"), nothing)["lang"]).first()[0] == "und"


def test_language_of_many_copies(spark):
    texts = {"en": "the house and the garden", "de": "ich denke nicht dass es regnet", "fr": "je voudrais une chambre", "es": "los perros duermen mucho", "fi": "hyvää päivää kaikille"}
    rows = spark.createDataFrame([(text, lang) for lang, text in texts.items()], "text string, lang string")
    languages = fit_languages(rows.crossJoin(spark.range(100_000)))
    assert languages.languages == sorted(texts)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Every pair of texts compared."""
    sets, label = [shingles(text) for text in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    originals = [rng.choices(words, k=rng.choice([3, 6, 30, 90])) for _ in range(20)]
    passage, texts = rng.choices(words, k=25), []
    for i in range(350):
        copy = list(originals[0] if i % 3 else rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy + passage * (i % 4 == 0)))
    texts += [*ODD, "A b", "Q w e r t", "q W e r t"]
    found = near_duplicates(documents(spark, texts).repartition(5)).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == components(texts)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_benchmark_passages(spark):
    item = "which of these seven rivers flows north through the old town before it meets the sea"
    texts = [f"Intro. {item.upper()}! More.", item, item.replace("seven", "nine"), "nothing to see here at all", *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "a b")], "item_id long, text string")
    found = benchmark_passages(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start"]) for r in found) == [(0, 7, 1), (1, 7, 0)]
    assert benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_passages_of_items_that_share_wording(spark):
    """One word of 64 is changed, which leaves 55 of 65 shingles in common."""
    words = [f"w{i}" for i in range(64)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i in range(10)], "item_id long, text string")
    near = " ".join([*words[:30], "other", *words[31:]])
    found = benchmark_passages(documents(spark, [near]), benchmark).collect()
    assert sorted((r["item_id"], r["start"], round(r["similarity"], 6)) for r in found) == [(i, 0, round(55 / 65, 6)) for i in range(10)]


def test_benchmark_passages_at_the_least_similarity(spark):
    """One word of 49 is changed, which leaves 40 of 50 shingles in common."""
    texts = [[f"w{i}x{k}" for k in range(49)] for i in range(300)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "item_id long, text string")
    near = documents(spark, [" ".join([*words[:20], "other", *words[21:]]) for words in texts])
    found = benchmark_passages(near, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(300)]


def test_benchmark_passages_equal_a_search_of_all_windows(spark):
    """Items that share much of their wording, and documents with changed copies of them."""
    rng = random.Random(5)
    common = [f"c{i}" for i in range(20)]
    items = [common[: rng.choice([0, 8, 20])] + [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 20, 50]))] for _ in range(25)]
    texts = []
    for i in range(60):
        copy = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2])):
            copy[rng.randrange(len(copy))] = "other"
        texts.append([f"x{i}"] * rng.randrange(4) + copy + ["end"] + common)

    def shingles(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    expected = set()
    for d, words in enumerate(texts):
        for n, item in enumerate(items):
            known = shingles(item)
            starts = {max(at - place, 0) for at, own in enumerate(shingles(words)) for place, theirs in enumerate(known) if own == theirs}
            windows = [set(shingles(words[start : start + len(item)])) for start in starts]
            if any(len(w & set(known)) / len(w | set(known)) >= 0.8 for w in windows):
                expected.add((d, n))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    docs = documents(spark, ["... " + " ".join(words) for words in texts]).withColumn("windows", F.lit(1))
    found = benchmark_passages(docs, benchmark).collect()
    assert len(expected) > 30 and {(r["doc_id"], r["item_id"]) for r in found} == expected


def test_word_encoder_equals_whole_texts():
    texts = ["It's 5 o'clock, SIR.\r\n\tOk", "<|endoftext|> a<|endoftext|>b", "\x1c a\x1cb　y É́ ΌΣΟΣ İx ́z", "", "中文 字"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(tokenizer_file()).encode(texts)]
    assert encoded == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_word_encoder_encodes_a_word_once_with_and_without_a_stop(monkeypatch):
    learned = []
    learn = WordEncoder._learn
    monkeypatch.setattr(WordEncoder, "_learn", lambda self, words: learned.extend(words) or learn(self, words))
    texts = ["Rivers, rivers. rivers", "rivers... é. rivers.,", ". , rivers."]
    encoder, tokenizer = WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    encoded = [np.frombuffer(ids, "<u4").tolist() for text in texts for ids in encoder.encode([text])]
    assert encoded == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(learned) == sorted([".", ",", "rivers", "rivers...", "é.", "rivers.,"])


def test_hilbert_key_moves_one_step_at_a_time():
    points = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_key(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token_once(spark):
    texts = [*ODD, *(f"text number {i} " * (i % 40) for i in range(200))]
    packed = pack(documents(spark, texts), tokenizer_file(), length=64).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum().shift(fill_value=0)).all() and pieces["length"].sum() <= 64
    assert packed["doc_id"].nunique() == len(texts)
    assert pack(documents(spark, []), tokenizer_file()).count() == 0


def test_rare_sources_spread_over_all_shards(spark):
    rows = [(i, "text", "en", "big" if i < 800 else f"rare {i}") for i in range(1000)]
    placed = interleaved_shards(spark.createDataFrame(rows, DOCUMENTS), shards=8).toPandas()
    rare = placed[placed["source"] != "big"].groupby("shard").size()
    assert len(rare) == 8 and rare.min() >= 10 and rare.max() <= 45


def test_every_text_with_a_letter_gets_a_learned_language(spark):
    english, german = "the house and the garden are in the city", "das haus und der garten sind in der stadt"
    languages = fit_languages(spark.createDataFrame([(f"{english} {i}", "en") for i in range(30)] + [(f"{german} {i}", "de") for i in range(20)], "text string, lang string"))
    texts = ["und", "THE", "ok", "é", "中文", "x", "12 %", "", None]
    found = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", language(F.col("text"), languages).alias("found")).orderBy("id").collect()
    assert [r["found"]["lang"] for r in found] == ["de", "en", "en", "en", "en", "en", "und", "und", "und"]
