"""Phrases of an index and collocations of a corpus, against plain counting."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dockflow.llm import collocations as collocations_module
from dockflow.llm.collocations import collocations
from dockflow.llm.fm_index import phrases


def counted_phrases(text: list[int], longest: int) -> dict:
    """Count, single left and single right neighbour (0 if none) of each phrase without a 0."""
    counts, sides = Counter(), defaultdict(lambda: (set(), set()))
    for size in range(2, longest + 1):
        for i in range(len(text) - size + 1):
            phrase = tuple(text[i : i + size])
            if 0 not in phrase:
                counts[phrase] += 1
                sides[phrase][0].add(text[i - 1])
                sides[phrase][1].add(text[(i + size) % len(text)])
    single = {p: [next(iter(s)) if len(s) == 1 and len(p) < longest else 0 for s in both] for p, both in sides.items()}
    return {p: (n, *single[p]) for p, n in counts.items()}


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_index_lists_every_phrase_once(longest):
    random = np.random.default_rng(longest)
    for words in range(1, 60):
        text = np.append(random.integers(0, 2 + words % 5, words), 0).astype(np.int32)
        found = {}
        for level in phrases(text, longest):
            rows = zip(map(tuple, level.words.tolist()), level.count.tolist(), level.left.tolist(), level.right.tolist())
            for phrase, *rest in rows:
                assert phrase not in found
                found[phrase] = tuple(rest)
        assert found == counted_phrases(text.tolist(), longest)


def plain_collocations(documents, longest: int, least: int, top: int) -> list:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in documents:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), " ".join(p), a, left, right, totals[lang], score))
        result += [(lang, rank, *row[3:]) for rank, row in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def corpus() -> list:
    random = np.random.default_rng(7)
    vocabulary = ["On", "the", "rental", "bike", "dock", "über", "die", "Brücke", "a\x00b", "I"]
    documents = [(None, None), ("en", None), ("en", ""), ("en", " \t\n..."), (None, "one bike. one bike"), ("", "one bike"), ("de", "einzeln")]
    for n in range(60):
        words = random.choice(vocabulary, random.integers(1, 80), p=np.arange(10, 0, -1) / 55)
        gaps = random.choice([" ", "  ", "\t", ". ", ",", "\r\n"], len(words), p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05])
        documents += [(["en", "de", None][n % 3], "".join(w + g for w, g in zip(words, gaps)))] * (1 + n % 3)
    # Longer than one stretch of text, and without any break.
    return documents + [("fr", "le petit velo bleu roule sur le grand pont " * 30_000)]


@pytest.mark.parametrize("longest, least, top", [(5, 4, 2000), (3, 2, 7), (2, 1000, 3)])
def test_collocations_equal_plain_counting(spark, longest, least, top):
    documents = corpus()
    table = spark.createDataFrame(documents, "lang string, text string").selectExpr("*", "1 AS word", "2 AS count", "3 AS id").repartition(5)
    found = collocations(table, longest, least, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(documents, longest, least, top)


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    # The expression that scores a cut, on counts of a very large corpus.
    from dockflow.llm.collocations import SCORE

    a, l, r, n = 987_654_321_012, 1_234_567_890_123, 2_345_678_901_234, 9_876_543_210_987
    table = spark.createDataFrame([(a, l, r, n)], "a long, l long, r long, n long")
    assert table.selectExpr(SCORE).first()[0] == 1000 * a * n // (l * r)


def test_texts_are_passed_to_python_in_small_batches(spark, monkeypatch):
    setting, used = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    find = collocations_module.frequent_phrases
    monkeypatch.setattr(collocations_module, "frequent_phrases", lambda *given: used.append(int(spark.conf.get(setting))) or find(*given))
    before = spark.conf.get(setting)
    texts = spark.createDataFrame([("en", "one small text")], "lang string, text string")
    assert collocations(texts).count() == 0
    assert used == [500] and spark.conf.get(setting) == before


@pytest.mark.parametrize("known, longest", [(1, 2), (2, 3), (3, 5)])
def test_each_pass_reports_only_phrases_longer_than_those_known(known, longest):
    everything = np.full(1 << collocations_module.FILTER_BITS - 3, 255, np.uint8)
    texts = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": ["a b c d e f", "a b c d e. a b"]})
    found = pa.Table.from_batches(collocations_module._index_shards([everything] * known, longest)(iter([texts]))).to_pylist()
    counts = Counter()
    for row in found:
        counts[sum(row[f"w{k}"] != 0 for k in range(longest))] += row["count"]
    # Pieces of six, five and two words hold so many phrases of each length.
    assert counts == {size: n for size, n in {2: 10, 3: 7, 4: 5, 5: 3}.items() if known < size <= longest}


def test_words_are_filtered_before_a_shard_of_them_is_held(monkeypatch):
    stretch = np.arange(1 << 16, dtype=np.uint64), np.arange(1 << 16) > 0
    monkeypatch.setattr(collocations_module, "_frequent_runs", lambda *_: (tuple(part.copy() for part in stretch) for _ in range(32)))
    nothing = np.zeros(1 << collocations_module.FILTER_BITS - 3, np.uint8)
    tracemalloc.start()
    try:
        assert sum(len(ids) for ids, _ in collocations_module._linked(iter([]), [nothing, nothing])) == 0
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
