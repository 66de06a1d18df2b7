"""Text operators against plain Python on small made-up rows."""

import os
import random
import re

import pytest
from pyspark.sql import Row

import corpus_pipeline
from salescope.llm import contamination, language, mixture, overlap, passages, quality, tokens

SPACE = r"[^\x20\x09-\x0D]+"


def _texts(seed=1, n=60):
    """Made-up documents: random words, exact and near copies, shared passages, and null, empty, blank and long texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n\t ", "one", "One", "a b c", " ".join(word() for _ in range(6000))]
    for _ in range(n):
        words = [word() for _ in range(rng.randint(1, 120))]
        if rng.random() < 0.4:
            at = rng.randrange(len(words))
            words[at:at] = passage[rng.randrange(20) : rng.randrange(30, 60)]
        texts.append(" ".join(words))
        if rng.random() < 0.5:
            near = list(words)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = word()
            texts.append("\n".join(near))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids, an id that two rows share, and columns named like those that operators add."""
    rows = [Row(doc_id=i, text=t, n_words="x", id="y", c0="z") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[10], rows[20]], "doc_id long, text string, n_words string, id string, c0 string")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("shingle, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_documents_match_all_pairs(docs, shingle, percent):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = re.findall(SPACE, _lower(r.text))
        sets.append({tuple(w[k : k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r.doc_id for r, h in zip(rows, group) if h == g) for g in group}
    expected = sorted((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert sorted(map(tuple, overlap.link_similar(docs, shingle=shingle, percent=percent).collect())) == expected
    kept = overlap.drop_similar(docs, shingle=shingle, percent=percent)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_repeated_passages_match_plain_search(docs):
    rows = docs.select("doc_id", "text").collect()
    words = [re.findall(SPACE, r.text or "") for r in rows]
    first = {}
    for r, w in zip(rows, words):
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), r.doc_id), r.doc_id)
    expected = []
    for r, w in zip(rows, words):
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r.doc_id for j in range(13)}
        expected.append((r.doc_id, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    cut = passages.cut_repeats(docs)
    assert set(cut.columns) == {*docs.columns, "n_removed"}
    assert sorted((r.doc_id, r.n_words, r.n_removed, re.findall(SPACE, r.text or "")) for r in cut.collect()) == sorted(expected)
    assert any(e[2] for e in expected)


def test_different_passages_with_a_common_start_stay(spark):
    """Made-up passages whose hashes agree in the upper 32 bits and in the least word run."""
    texts = [
        "yam yam bay zoo elm log rye fir yam ivy jay rye vat", "yam yam bay zoo fir web fir bay rye dew pea net jay",
        "yam yam bay zoo cod hay ivy pea kit elm cod pea dew", "yam yam bay zoo fir yam jay kit gum web log map web",
        "yam yam bay zoo elm ash gum gum urn zoo tin ivy map", "yam yam bay zoo hay kit elm fir fir cod elm map rye",
    ]
    cut = passages.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted((r.doc_id, r.text, r.n_removed) for r in cut.collect()) == [(i, t, 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_leaks_match_plain_search(spark, docs, block_bytes):
    source = [r.text for r in docs.collect() if r.text and len(r.text.split()) > 30]
    texts = [" ".join(source[0].split()[5:25]).upper(), "; ".join(source[3].split()[:12]), "one", "no such words", "", None]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    expected = []
    for r in docs.collect():
        w, hit, held = find(r.text), set(), []
        for i, text in enumerate(texts):
            item = find(text)
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            found = {k for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows}
            hit |= {k + j for k in found for j in range(n)}
            held += [i] if found else []
        expected.append((r.doc_id, len(w), len(hit), held))
    found = contamination.find_leaks(docs, items, block_bytes=block_bytes)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == sorted(expected)
    assert contamination.drop_leaked(docs, items).count() == sum(not e[2] for e in expected)
    for r in contamination.find_leaks(contamination.cut_leaked(docs, items).select("doc_id", "text"), items.where("item_id <> 2")).collect():
        assert r.n_words <= next(e[1] for e in expected if e[0] == r.doc_id)


def test_token_counts_match_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*_texts(2, 10), "I'll we've 'sand it's  two   spaces\n\n x", "héllo wörld 日本語 🙂🙂 ١٢٣", "a<|endoftext|>b <|endoftext|>", "aaaaaaaaaaaaaaaaaaaaaaa", " x y \t", "'", "''s", " 's"]
    counted = tokens.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    plain = tokenizers.Tokenizer.from_file(path)
    assert [(r.n_bytes, r.n_tokens) for r in sorted(counted, key=lambda r: r.doc_id)] == [
        (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for t in texts]


def test_languages_are_told_apart(spark):
    """Made-up languages, each with syllables of its own."""
    rng = random.Random(3)
    speech = {"xa": ["ka", "lo", "mi"], "xb": ["stra", "und", "ech"], "xc": ["ção", "ñe", "ro"]}
    say = lambda lang: " ".join("".join(rng.choices(speech[lang], k=rng.randint(1, 4))) for _ in range(40))
    rows = [(i, say(lang), lang) for i, lang in enumerate([*speech] * 40)] + [(900, None, "xa"), (901, "", None), (902, "12 34 !!", "xb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.learn_languages(docs.where("doc_id % 2 = 0"))).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.5 for r in found if r.doc_id < 900)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id >= 900)
    empty = language.identify_language(docs, language.learn_languages(docs.limit(0)))
    assert {r.lang_pred for r in empty.collect()} == {"und"}


def test_more_languages_than_a_mask_has_bits(spark):
    """Made-up languages, each of one word with letters of its own."""
    rows = [(i, " ".join([chr(0x4E00 + 3 * i + k) for k in range(3)] * 5), f"x{i:02}") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.learn_languages(docs)).collect()
    assert len(found) == 70 and all(r.lang_pred == r.lang for r in found)


def test_rare_languages_are_learned(spark):
    """Made-up languages, one of them in 20 of 5,020 documents."""
    rng = random.Random(8)
    speech = {"often": ["ka", "lo", "mi"], "rare": ["stra", "und", "ech"]}
    rows = [(i, " ".join("".join(rng.choices(speech[l], k=3)) for _ in range(20)), l) for i, l in enumerate(["rare"] * 20 + ["often"] * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.learn_languages(docs, sample_rows=50, language_rows=20))
    assert found.where("lang_pred = lang AND score > 0.5").count() == len(rows)


def test_near_copies_without_an_id_are_found(spark):
    """Made-up texts: near copies, most of them without an id."""
    words = [f"w{i}" for i in range(200)]
    near = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in (20, 90, 150)]
    docs = spark.createDataFrame([(None, near[0]), (None, near[1]), (None, near[1]), (None, near[2]), (5, "something else")], "doc_id long, text string")
    assert overlap.drop_similar(docs).count() == 2
    docs = docs.unionByName(spark.createDataFrame([(3, " ".join(words))], docs.schema))
    assert sorted(r.doc_id for r in overlap.drop_similar(docs).collect()) == [3, 5]
    assert sorted(r.component_id for r in overlap.link_similar(docs).collect()) == [3, 3, 3, 3, 3, 5]


def test_corpus_drops_documents_in_unknown_languages(spark):
    """Made-up languages; the unlabelled one shares a third of its words with a labelled one."""
    rng = random.Random(6)
    say = lambda syllables: "".join(rng.choices(syllables, k=3))
    known, other = ["ka", "lo", "mi"], ["stra", "und", "ech"]
    rows = [(i, " ".join(say(known) for _ in range(60)), "xa") for i in range(40)]
    rows += [(i, " ".join(say(known if k % 2 else other) for k in range(60)), None) for i in range(40, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == list(range(40))


def test_corpus_keeps_documents_with_words_of_short_items(spark, scratch):
    """Made-up benchmark items of one, two and twelve words."""
    long = "one two three four five six seven eight nine ten eleven twelve"
    spark.createDataFrame([(1, "the"), (2, "of course"), (3, long)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the cat, of course"), (2, f"so {long} it is")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()] == [1]


def test_quality_ranks_held_out_documents(spark):
    """Made-up good texts are words, bad ones are symbols and capitals."""
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["tree", "river", "stone", "light", "and"]) for _ in range(50)) + "."
    bad = lambda: " ".join(rng.choice(["BUY!!", "$$$", "|", "NOW%%"]) for _ in range(50))
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and len(scored) == len(rows)
    assert max(scored[i] for i in range(200, 400) if i % 4 == 0) < 0.3 < min(scored[i] for i in range(200, 400) if i % 4)
    assert quality.score_quality(docs, quality.learn_quality(docs, labels.limit(0))).where("score = 0.5").count() == len(rows)


def test_mixture_meets_targets(spark, docs):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(500)] + [(7, "x y", "a"), (None, "z", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix_sources(mixture.with_sizes(table)).collect()
    assert len(mixed) == len(rows)
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 1 and target <= 2 * sum(r.size for r in own)
        assert all(r.size == 0 or r.taken in (0, r.size, 2 * r.size) for r in own)
    assert sorted(map(str, mixture.mix_sources(mixture.with_sizes(table.repartition(5))).collect())) == sorted(map(str, mixed))
    assert mixture.mix_sources(mixture.with_sizes(table.limit(0))).count() == 0


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert overlap.link_similar(none).count() == overlap.drop_similar(none).count() == passages.cut_repeats(none).count() == 0
    assert contamination.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert contamination.find_leaks(docs, none.withColumnRenamed("doc_id", "item_id")).where("n_hit > 0").count() == 0
