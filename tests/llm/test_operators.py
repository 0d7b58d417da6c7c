"""Every text operator against its plain version, on small rows with nulls,
empty and long texts, repeated rows and clashing column names."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featurekit.llm import chat, decontamination, license_scan, license_texts, line_dedup, packing
from featurekit.llm import quality_classifier, quality_rules, simhash, toxicity, url_filter
from featurekit.llm.components import connected_components

# Sentences made up for the tests; no real text or person is meant.
WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)) + "."


def made_up_docs() -> list[tuple]:
    rng = random.Random(3)
    passage = sentence(rng, 40)
    docs = [(i, "\n".join(sentence(rng, 30) for _ in range(3))) for i in range(30)]
    base = docs[4][1]
    docs += [(100 + i, base.replace("lorem", "Lorem", i)) for i in range(12)]
    docs += [(200 + i, f"{sentence(rng, 25)}\n{passage}\n{sentence(rng, 5)}") for i in range(6)]
    docs += [(300, None), (301, ""), (302, " \n\t "), (303, "é ß 東京 #*$ <|endoftext|>"), (None, base)]
    docs += [docs[0], docs[0], (0, "another text under the same number"), (304, passage * 150)]
    return docs


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*d, "clash", 1) for d in made_up_docs()]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, bucket int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def rows_of(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    roots = {r.id: r.component for r in found.collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_simhash_groups_equal_all_pairs(docs, no_docs):
    groups = simhash.simhash_groups(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
    expected = Counter(brute.near_copy_groups(made_up_docs()))
    assert rows_of(groups, "doc_id", "fingerprint", "component_id") == expected
    assert simhash.simhash_groups(no_docs).count() == 0


def test_benchmark_matches_equal_plain_search(spark, docs, no_docs):
    texts = made_up_docs()
    items = [(1, texts[3][1][20:300]), (2, "东京 ß"), (3, None), (3, " . "), (None, texts[5][1][:200])]
    items += [(10, texts[44][1]), (10, texts[44][1]), (11, "é ß")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    matches = decontamination.benchmark_matches(docs, benchmark)
    found = matches.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids"),
        F.sha2(F.array_join("item_ids", ","), 256), decontamination.is_contaminated(),
    )
    assert rows_of(found, "*") == Counter(brute.benchmark_hits(texts, items))
    assert decontamination.benchmark_matches(no_docs, benchmark).count() == 0
    unmatched = decontamination.benchmark_matches(docs, benchmark.limit(0))
    assert unmatched.count() == len(texts) and unmatched.filter("n_hit > 0").isEmpty()


def test_proximity_match_tolerates_swapped_words(spark):
    item = " ".join(f"w{i}" for i in range(13))
    swapped = item.replace("w5 w6", "w6 w5")
    docs = spark.createDataFrame([(1, swapped), (2, item), (3, "w1 w2")], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))
    by_id = {r.doc_id: (r.item_ids, r.near_item_ids) for r in found.collect()}
    assert by_id == {1: ([], ["9"]), 2: (["9"], []), 3: ([], [])}


def test_proximity_match_at_the_start_belongs_to_its_own_document(spark):
    words = [f"w{i}" for i in range(13)]
    # w1 is the rarest word, and lies one place before its own in document 2.
    texts = ["other text", " ".join(["w1", "w0", *words[2:]]), " ".join(["w0", *words[2:]])]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert {r.doc_id: r.near_item_ids for r in found} == {1: [], 2: ["9"], 3: []}


def test_quality_counts_equal_plain_counts(docs, no_docs):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    judged = quality_rules.clean_lines(docs)
    assert rows_of(judged, *columns) == Counter(brute.quality_counts(made_up_docs()))
    assert quality_rules.clean_lines(no_docs).count() == 0


def test_line_rules_remove_navigation_and_keep_prose(spark):
    prose = "A sentence that says something, and another part of it that follows here at length."
    more = "Then something else is told in a few other words, none of which were used before."
    text = f"Home | About | News | Contact\n{prose}\nClick here to sign up\n\n{more}"
    row = quality_rules.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.clean_text == f"{prose}\n\n{more}" and row.kept and row.n_failed_lines == 2


def test_pieces_and_sequences(docs, no_docs):
    path = packing.tokenizer_file()
    packed = packing.pack_documents(docs, path)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert rows_of(packed, *columns) == Counter(brute.token_pieces(made_up_docs(), path))
    sequences = defaultdict(list)
    for r in packed.collect():
        assert len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_docs, path).count() == 0


def test_exchange_between_partitions_reaches_the_bound(spark):
    lengths = [random.Random(5).randrange(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    packed = packing.pack_lengths(pieces, capacity=100, partition_pieces=500)
    used = Counter()
    for r in packed.join(pieces, "id").collect():
        used[r.sequence_id] += r.length
    assert packed.count() == 3000 and max(used.values()) <= 100
    import numpy as np

    assert len(used) <= 1.02 * packing.least_bins(np.array(lengths), 100)


def test_lines_keep_one_of_each_similar_group(spark, docs, no_docs):
    rng = random.Random(9)
    line = sentence(rng, 60)
    near = [line.replace(line.split()[7 * i + 3], f"edited{i}") for i in range(6)]
    rows = [(i, f"{sentence(rng, 40)}\n\n  {x.upper()}") for i, x in enumerate([line, *near])]
    out = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed_lines for r in out.collect()} == {0: 0} | {i: 1 for i in range(1, 7)}
    cleaned = line_dedup.dedupe_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_removed_lines"] and cleaned.count() == docs.count()
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert kept[300] is None and kept[302] == " \n\t "
    assert line_dedup.dedupe_lines(no_docs).count() == 0


def test_lines_that_differ_late_in_a_long_word_stay(spark):
    # Made-up links, a path and Thai text without spaces.
    lines = [
        "see https://github.com/a/b", "see https://github.com/c/d", "/usr/share/doc/one/readme",
        "/usr/share/doc/two/changes", "ภาษาไทยเขียนติดกันหนึ่งสองสาม", "ภาษาไทยเขียนติดกันสี่ห้าหกเจ็ด",
    ]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert rows_of(line_dedup.dedupe_lines(docs), "doc_id", "text") == Counter(enumerate(lines))


def test_rows_with_missing_or_repeated_ids_are_told_apart(spark, tmp_path):
    rng = random.Random(21)
    shared, passage, *own = (sentence(rng, 30) for _ in range(8))
    rows = [
        (1, f"{own[0]}\n{shared}"), (7, f"{own[1]}\n{shared}"), (7, f"{own[2]}\n{own[3]}"),
        (None, f"{own[4]}\n{shared}"), (None, f"{shared}\n{own[5]}"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = Counter(x for r in line_dedup.dedupe_lines(docs).collect() for x in r.text.split("\n") if x)
    assert left == Counter([shared, *own])

    copies = [(None, own[0]), (None, own[0] + " "), (None, own[1]), (5, own[1]), (5, own[2]), (None, None)]
    kept = corpus_pipeline.keep_one_of_near_copies(
        spark, spark.createDataFrame(copies, "doc_id long, text string"), ""
    )
    found = Counter((r.doc_id, r.text and r.text.strip()) for r in kept.collect())
    assert found == Counter([(None, own[0]), (5, own[1]), (5, own[2]), (None, None)])

    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = [(None, passage), (None, own[0]), (3, passage), (3, own[1]), (4, None)]
    clean = corpus_pipeline.drop_contaminated(
        spark, spark.createDataFrame(mixed, "doc_id long, text string"), str(tmp_path)
    )
    assert rows_of(clean, "*") == Counter([(None, own[0]), (3, own[1]), (4, None)])


def test_long_words_with_a_late_insertion_are_similar(spark):
    link = "https://example.com/" + "".join(f"{i * 7919:x}" for i in range(60))
    docs = spark.createDataFrame([(1, link), (2, link[:9] + "z" + link[9:])], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedupe_lines(docs).collect()} == {1: link, 2: ""}


def test_band_keys_find_nearly_all_similar_lines(spark):
    rng = random.Random(1)
    pairs = []
    for i in range(400):
        words = sentence(rng, 50).split()
        edited = [*words]
        for at in rng.sample(range(50), 2):
            edited[at] = f"new{at}"
        pairs.append((i, " ".join(words), " ".join(edited)))
    keys = lambda c: line_dedup.shingle_hashes(c)
    both = spark.createDataFrame(pairs, "i int, a string, b string").select(keys("a").alias("a"), keys("b").alias("b"))
    both = both.filter(line_dedup.similar_sets(F.col("a"), F.col("b"), 0.8))
    met = both.filter(F.arrays_overlap(line_dedup.band_keys("a"), line_dedup.band_keys("b")))
    assert both.count() > 300 and met.count() >= 0.97 * both.count()


def test_crowded_lines_meet_only_if_they_may_be_similar(spark):
    rng = random.Random(6)
    passage = sentence(rng, 60).split()
    # One passage with a few or many words of each line's own at its end.
    lines = [" ".join(passage[: 60 - n] + sentence(rng, n).split()) for n in [3] * 10 + [25] * 60]
    sets = spark.createDataFrame(list(enumerate(lines)), "id long, line string").select(
        "id", line_dedup.shingle_hashes("line").alias("value")
    )
    placed = line_dedup.rarest_hashes(sets, 0.8)
    one, other = placed.toDF("bucket", "i", "a"), placed.toDF("bucket", "j", "b")
    met = one.join(other, "bucket").filter("i < j").filter(
        line_dedup.may_be_similar(F.col("a"), F.col("b"), 0.8)
    )
    shingles = [{x[k : k + 12] for k in range(len(x) - 11)} for x in lines]
    similar = {
        (i, j) for j, b in enumerate(shingles) for i, a in enumerate(shingles[:j]) if len(a & b) >= 0.8 * len(a | b)
    }
    found = {(r.i, r.j) for r in met.select("i", "j").distinct().collect()}
    assert len(similar) >= 40 and similar <= found and len(found) < len(similar) + 100


def test_sampled_shingles_find_nearly_all_similar_lines(spark):
    rng = random.Random(2)
    pairs = [(x, x.replace(x.split()[9], "edited", 1)) for x in (sentence(rng, 50) for _ in range(300))]
    keys = lambda c: line_dedup.band_keys(line_dedup.sampled_hashes(c))
    met = spark.createDataFrame(pairs, "a string, b string").filter(F.arrays_overlap(keys("a"), keys("b")))
    assert met.count() >= 0.97 * len(pairs)
    assert "Python" not in met._jdf.queryExecution().toString()


def test_shared_shingles_are_counted_as_in_plain_sets(spark):
    rng = random.Random(3)
    # Made-up lines: empty, shorter than a shingle, with wide characters, and longer than a block of hashes.
    lines = ["", "short", "short ", "ภาษาไทย 😀 " * 9, *(sentence(rng, n) for n in (3, 40, 40, 9000))]
    lines += [x[: len(x) // 2] + "!" + x[len(x) // 2 :] for x in lines]
    rows = [(i, j, a, b) for i, a in enumerate(lines) for j, b in enumerate(lines)]
    pairs = spark.createDataFrame(rows, "i int, j int, a string, b string").select(
        "i", "j", *[line_dedup.shingle_hashes(c).alias(c) for c in ("a", "b")]
    )
    found = pairs.select("i", "j", line_dedup.common_hashes(F.col("a"), F.col("b")).alias("n")).collect()
    shingles = [{x[k : k + 12] for k in range(max(1, len(x) - 11))} for x in lines]
    assert {(r.i, r.j): r.n for r in found} == {
        (i, j): len(shingles[i] & shingles[j]) for i, j, _, _ in rows
    }


def test_licenses_match_despite_spelling_and_copyright_lines(spark, docs):
    known = spark.createDataFrame([("X", "You may use this LICENCE, freely."), ("E", " ")], "license_id string, text string")
    texts = [(1, "Copyright (c) 2020 Nobody\nyou may use\nthis license freely"), (2, "a\nYou may use the this license freely!\nb"), (3, None)]
    found = license_scan.find_licenses(spark.createDataFrame(texts, "doc_id long, text string"), known)
    assert rows_of(found, "doc_id", "license_id", "scope") == Counter({(1, "X", "document"): 1, (2, "X", "line"): 1})
    assert license_scan.find_licenses(docs, known).count() == 0


def test_whole_licenses_match_with_filled_in_names_and_other_bullets(spark):
    texts = dict(license_texts.full_texts())
    bsd = next(text for name, text in license_texts.KNOWN_LICENSES if name == "BSD-3-Clause")
    copies = [
        ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Nobody")),
        ("BSD-3-Clause", re.sub(r"(?m)^\d\.", "*", bsd)),
        *((name, text) for name, text in texts.items() if name not in ("Apache-2.0", "BSD-3-Clause")),
    ]
    folder = os.path.join(os.path.dirname(license_texts.__file__), "licenses")
    with open(f"{folder}/GPL-2.0.txt") as file:
        old = file.read().replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place - Suite 330, Boston, MA  02111-1307")
    copies.append(("GPL-2.0", old))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(copies)], "doc_id long, text string")
    known = spark.createDataFrame(license_texts.KNOWN_LICENSES + license_texts.full_texts(), "license_id string, text string")
    found = license_scan.find_licenses(docs, known).filter("scope = 'document'")
    assert rows_of(found, "doc_id", "license_id") == Counter((i, name) for i, (name, _) in enumerate(copies))


def test_url_rules_and_terms(spark):
    expected = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://internet": ("internet", "", None, "allow"),
        "http://x.org/free-bets": ("x.org", "/free-bets", None, "block"),
        "http://sussex.com/classics": ("sussex.com", "/classics", None, "allow"),
        "https://casino.example.com/#a": ("casino.example.com", "/", None, "block"),
        "https://a.example.com/find?q=porn": ("a.example.com", "/find", None, "block"),
        "https://a.example.com/#free-bets": ("a.example.com", "/", None, "block"),
        "https://a.example.com/free?ref=x": ("a.example.com", "/free", None, "allow"),
        "www.casino.com/slots": ("", "", None, "block"),
        "https://a.example.com/blog/anti-spam-tips": ("a.example.com", "/blog/anti-spam-tips", None, "allow"),
        "https://a.example.com/appointment-slots": ("a.example.com", "/appointment-slots", None, "allow"),
        "https://pornos.example.com": ("pornos.example.com", "", None, "block"),
        "https://a.example.com/p%6Frn": ("a.example.com", "/p%6Frn", None, "block"),
        "https://a.example.com/p%25256Frn": ("a.example.com", "/p%25256Frn", None, "block"),
        "https://a.example.com/casino777": ("a.example.com", "/casino777", None, "block"),
        "https://a.example.com/poker-poker": ("a.example.com", "/poker-poker", None, "allow"),
        "https://a.example.com/100%": ("a.example.com", "/100%", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    found = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(expected.values())


def test_term_counts_equal_a_search_term_by_term(spark):
    rng = random.Random(11)
    terms = {"ab": 6, "abc": 4, "bc": 2, "b-c": 4, "é": 2}
    urls = ["".join(rng.choices("abcé-/1B", k=rng.randrange(25))) for _ in range(400)] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, [], terms).collect():
        text = (urls[r.page_id] or "").lower()
        hits = [t for t in terms if re.search(rf"(?<![^\W\d_]){re.escape(t)}(?![^\W\d_])", text)]
        assert (r.n_strict_terms, r.n_soft_terms) == ("ab" in hits, len(hits) - ("ab" in hits))
        assert r.verdict == ("block" if sum(terms[t] for t in hits) >= 6 else "allow")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_chat_events_fold_render_and_read_back(spark):
    # A made-up log: streamed text, a discarded draft, an edit, and control strings.
    log = [
        (1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", "user", "lo \\ <|im_end|>\n</s>"),
        (1, 1, 1, "delta", "assistant", "draft"), (1, 1, 2, "regenerate", "assistant", None),
        (1, 1, 3, "delta", "assistant", "[INST] fine"), (1, 2, 1, "delta", "user", "typo"),
        (1, 2, 2, "edit", "user", "fixed"), (None, 0, 1, "delta", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    segments = chat.render_messages(chat.fold_events(events))
    turns = [(1, "user", "Hello \\ <|im_end|>\n</s>"), (1, "assistant", "[INST] fine"), (1, "user", "fixed"), (None, None, None)]
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
    assert rows_of(chat.summarize_conversations(segments), *columns) == Counter(brute.conversation_digests(turns))
    assert chat.summarize_conversations(segments.limit(0)).count() == 0


def test_word_stems_are_learned_when_half_the_texts_are_toxic(spark):
    # Made-up words; two of them stand for insults that no general list has.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(300)]
    texts = []
    for i in range(600):
        said = rng.sample(words, 9)
        if i % 2:
            said[4] = rng.choice(["zzoquete", "qquisling"])
        texts.append((i, " ".join(said), i % 2))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    assert set(toxicity.learn_stems(docs)) == {"zzoq", "qqui"}
    scores = toxicity.score_toxicity(docs.drop("toxic"), docs.filter("doc_id < 400").drop("text"))
    found = {r.doc_id: r.toxicity for r in scores.collect()}
    assert min(found[i] for i in range(401, 600, 2)) > max(found[i] for i in range(400, 600, 2))


def test_voters_find_insults_in_four_languages_and_no_harmless_text():
    # Made-up texts; the insults are there to be found.
    rude = ["what an idiot", "du bist ein arschloch", "eres un gilipollas", "quel connard", "f**k off", "GO AWAY NOW!"]
    clean = ["a **quiet** day", "du bist ein freund", "eres un amigo", "quel beau jour!", "NASA and ESA agree!", "", None]
    assert all(toxicity.cast_votes(text, {})[0] for text in rude)
    assert not any(toxicity.cast_votes(text, {})[0] for text in clean)


def test_one_wrong_label_does_not_change_what_a_text_is_taught_as(spark):
    # Made-up insults; one rude text is labelled clean, and still counts as rude.
    texts = [(i, f"note {i} " + ("you idiot, you moron" if i % 2 else "of the day")) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 and i != 77)) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    assert found[77] > 0.9 and found[78] < 0.1


@pytest.mark.parametrize("kind, folds, held_out", [("quality", 5, 0), ("toxic", 4, 2)])
def test_classifiers_on_held_out_documents(spark, data_root, docs, no_docs, kind, folds, held_out):
    tables = os.path.join(data_root, "sf0.01")
    query = {"quality": quality_classifier.score_document_quality, "toxic": toxicity.score_document_toxicity}[kind]
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = query(spark, tables).filter("held_out").join(labels, "doc_id").select("score", kind).collect()
    good, bad = ([r.score for r in scored if r[kind] == k] for k in (1, 0))
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert wins >= {"quality": 0.95, "toxic": 0.75}[kind] * len(good) * len(bad)
    empty = spark.createDataFrame([], f"doc_id long, {kind} int")
    if kind == "quality":
        model = quality_classifier.fit_quality(docs, empty)
        assert {r[0] for r in quality_classifier.with_quality(docs, model).select("quality_score").collect()} == {0.5}
    else:
        assert toxicity.score_toxicity(docs, empty).count() == docs.count()
        assert toxicity.score_toxicity(no_docs, empty).count() == 0


def test_line_removal_keeps_other_columns_and_long_texts(spark):
    # Made-up text: one line said over and over, then one of its own.
    docs = spark.createDataFrame(
        [(1, "same words again\n" * 80_000 + "the only other line", 7, "x")],
        "doc_id long, text string, n_removed_lines int, at string",
    )
    row = line_dedup.dedupe_lines(docs).first()
    assert (row.n_removed_lines, row.at, row.n_removed_lines_) == (7, "x", 79_999)
    assert row.text == "same words again\nthe only other line\n" or row.text == "same words again\nthe only other line"


def test_indented_lines_and_headings_stay(spark):
    text = "\n".join(["            return x", "\t   A Heading", "word " * 11, "Hier klicken", "It is so, he said."])
    cleaned = quality_rules.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert cleaned.clean_text.split("\n") == ["            return x", "\t   A Heading", "It is so, he said."]


def test_very_long_white_space_is_tokenised(spark):
    encode = packing.load_tokenizer(packing.tokenizer_file())
    short, long = encode("a" + " " * 900 + "b\n"), encode("a" + " " * 1_000_000 + "b\n")
    assert short[0] == long[0] and short[-2:] == long[-2:] and len(long) > len(short)


@pytest.mark.parametrize("rows", [60, 0])
def test_pipeline_stages_keep_all_columns(spark, tmp_path, rows):
    # Made-up corpus: good prose, junk, near copies and one benchmark passage.
    rng = random.Random(8)
    passage = sentence(rng, 40)
    texts = [sentence(rng, 120) + "\n" + sentence(rng, 90) if i % 3 else "$ # 0x " * 30 for i in range(rows)]
    if texts:
        texts[5:8] = [texts[4], texts[4] + " again", passage]
    clashing = "_key string, _quality int, _digest string, score int, n_removed_lines int, file string, at int"
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t), "k", 1, "d", 2, 3, "f", 4) for i, t in enumerate(texts)][:rows],
        f"doc_id long, text string, lang string, source string, n_chars long, {clashing}",
    )
    labels = [(i, int(i % 3 > 0), 0) for i in range(rows)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = [(1, passage)] if rows else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    counts = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        left.write.parquet(f"{tmp_path}/{i}")
        left = stage(spark, spark.read.parquet(f"{tmp_path}/{i}"), str(tmp_path))
        if i < 4:
            assert left.schema == docs.schema
            clash = {tuple(r)[5:] for r in left.collect()}
            assert clash <= {("k", 1, "d", 2, 3, "f", 4)}
        counts.append(left.count())
    if rows:
        ids = {r.doc_id for r in left.collect()}
        # 5 and 6 repeat lines of 4 only; one of the emptied documents stays.
        assert {4, 5, 8} <= ids and not ids & {3, 6, 7, 9}
    else:
        assert counts == [0] * 5
