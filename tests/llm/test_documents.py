"""Operators on documents against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib
from datetime import date

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import contamination, near_duplicates, packing, pseudonyms, quality, repeated_lines, token_files
from quarry.llm.tokens import TextEncoder, tokenizer_text

#: Made-up texts: missing, empty, without words, repeated, long, with odd white space.
TEXTS = [None, "", " \n\t", "one", "one two", "Don't stop,  now!\n\n next", "a b c d e f g", "A B c d e f g", "a b c d e f g",
         "<|endoftext|> é ñ 漢字", "word " * 3000 + "end"]


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with a missing and a repeated doc_id, and columns named like those of the operators."""
    rows = [(i if i else None, x, "s", "x", i) for i, x in enumerate(TEXTS)] + [(8, TEXTS[8], "s", "x", 8)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, fingerprint string, start long")


@pytest.fixture(scope="module")
def none(odd):
    return odd.filter("false")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(tokenizer_text())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_the_tokenizer_on_random_text(ids_of):
    pick, encode = random.Random(1), TextEncoder(tokenizer_text(), cached_words=50).encode
    parts = ["<|endoftext|>", "a", "b's", " ", "\n", "\t", "　", "é", "1", "²", "!", ".)", "don't", "x̂", "\u0085"]
    for text in ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]:
        assert encode(text) == np.array(ids_of(text), "<u4").tobytes()


def test_packed_pieces_hold_every_token_once(odd, none, ids_of):
    pieces = packing.pack_documents(odd, capacity=64).toPandas()
    want = sum(len(ids_of(x)) + 1 for x in [*TEXTS, TEXTS[8]])
    assert pieces.length.sum() == want
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    long = pieces[pieces.doc_id == 10].sort_values("start")
    assert np.frombuffer(b"".join(long.token_ids), "<u4").tolist() == [*ids_of(TEXTS[10]), 1]
    assert packing.pack_documents(none).count() == 0


def test_packing_leaves_little_room_and_balances_cost():
    lengths = np.random.default_rng(2).integers(1, 1500, 3000).tolist()
    placed, used = packing.place(lengths, 2048, 1 / 4096)
    assert used == -(-sum(lengths) // 2048)
    cost = np.zeros(used)
    for _, _, length, sequence, _ in placed:
        cost[sequence] += length + length ** 2 / 4096
    assert cost.std() < 0.06 * cost.mean()


def test_token_files_return_documents_in_order(odd, none, ids_of):
    got = token_files.read_token_files(token_files.write_token_files(odd, file_tokens=100)).toPandas().sort_values("start")
    ids = [[*ids_of(x), 0] for x in [*TEXTS[:9], TEXTS[8], *TEXTS[9:]]]
    assert got.start.tolist() == [0, *np.cumsum([len(x) for x in ids])[:-1]]
    assert got.ids_crc32.tolist() == [checksum(x) for x in ids]
    assert got.doc_id.isna().sum() == 1
    assert token_files.read_token_files(token_files.write_token_files(none)).count() == 0


def test_direct_codes_give_any_part():
    numbers = np.random.default_rng(3)
    for size in (0, 1, 511, 512, 513, 3000):
        values = numbers.integers(0, 2 ** numbers.integers(1, 32), size, dtype="uint32")
        codes = token_files.DirectCodes.of(values)
        for start, stop in np.sort(numbers.integers(0, size + 1, (40, 2))).tolist():
            assert codes.part(start, stop).tolist() == values[start:stop].tolist()
    assert codes[2999] == values[2999]


def test_damaged_token_file_is_refused():
    with pytest.raises(ValueError):
        token_files.read_codes(token_files.HEADER.pack(b"NOTATOKE", 1, 1, 0, 0))


def test_fingerprints_and_groups_equal_brute_force(spark, odd, none):
    def plain(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    got = near_duplicates.near_duplicates(odd).toPandas()
    assert len(got) == len(TEXTS) + 1
    want = {i: f"{plain(x):016x}" for i, x in enumerate(TEXTS) if i}
    assert {int(r.doc_id): r.fingerprint for r in got.itertuples() if r.doc_id == r.doc_id} == want
    groups = got.dropna().set_index("doc_id").component_id
    assert groups[8].tolist() == [6, 6] and groups[7] == 6 and groups[2] == 1
    assert near_duplicates.near_duplicates(none).count() == 0


def test_links_connect_chains_and_dense_groups(spark):
    numbers = np.random.default_rng(4)
    values = [int(x) for x in numbers.integers(0, 2 ** 63, 60)]
    for _ in range(600):  # each near an earlier one
        values.append(values[numbers.integers(len(values))] ^ (1 << int(numbers.integers(63))) ^ (1 << int(numbers.integers(63))))
    values = np.unique(np.array(values, "int64"))
    rows = spark.createDataFrame([(int(x),) for x in values], "fingerprint long")
    links = near_duplicates.near_links(rows)
    assert links.count() < 12 * len(values)
    roots = {r.value: r.root for r in near_duplicates.connected(links).collect()}
    label = {int(x): int(x) for x in values}
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    for _ in range(len(values)):
        before = dict(label)
        for a, b in near:
            low = min(label[int(values[a])], label[int(values[b])])
            label[int(values[a])] = label[int(values[b])] = low
        if before == label:
            break
    assert {x: roots.get(x, x) for x in label} == label


def test_repeated_passages_go_but_for_the_first(spark, odd, none):
    passage = "\n".join(f"this line number {i} stands in several documents" for i in range(30))
    texts = [f"own start {i}\nanother own line {i}\n{passage}\nown end {i}\nlast own line {i}" for i in range(4)]
    docs = spark.createDataFrame([*enumerate(texts), (9, "a\nb\nc")], "doc_id long, text string").withColumn("hash", F.lit("kept"))
    got = {r.doc_id: r for r in repeated_lines.remove_repeated_passages(docs, "gone").collect()}
    assert got[0].text == texts[0] and got[9].text == "a\nb\nc" and got[0].hash == "kept"
    for i in (1, 2, 3):
        lines = got[i].text.split("\n")
        assert got[i].gone >= 20 and {f"own start {i}", f"last own line {i}"} <= set(lines)
        assert len(lines) + got[i].gone == 34
    same = repeated_lines.remove_repeated_passages(odd)
    assert sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))
    assert repeated_lines.remove_repeated_passages(none).count() == 0


def repeating(gap):
    """Documents that share passages of several lengths, lines joined by ``gap``, and their texts without repeats."""
    docs, want = [], []
    for n in (2, 3, 4, 5, 40):
        passage = gap.join(f"line {i} of {n} lines" for i in range(n))
        for copy in range(2):
            parts = [f"own start {len(docs)}", passage, f"own end {len(docs)}"]
            docs.append((len(docs), gap.join(parts)))
            want.append(gap.join(parts[::2] if copy else parts))
    return docs, dict(enumerate(want))


def test_short_passages_go_whole(spark):
    docs, want = repeating("\n")
    docs += [(100, "same\nsame\nsame"), (101, "x\nsame\nsame\nsame")]
    got = repeated_lines.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), "gone").collect()
    assert {r.doc_id: r.text for r in got} == want | {100: "same\nsame", 101: "x"}
    assert {r.doc_id: r.gone for r in got if r.doc_id >= 100} == {100: 1, 101: 3}


def test_passages_with_blank_lines_go_whole(spark):
    docs, want = repeating("\n\n")
    docs += [(100, "one\ntwo"), (101, "\n\none\ntwo\n\n")]
    got = repeated_lines.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), "gone").collect()
    assert {r.doc_id: r.text for r in got} == want | {100: "one\ntwo", 101: ""}
    assert {r.doc_id: r.gone for r in got if r.doc_id >= 100} == {100: 0, 101: 6}


def without_repeats(texts):
    """Texts without the neighbouring lines that stood together before, found one after the other."""
    firsts, got = {}, []
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for start in range(len(lines) - 1):
            doc, stop = firsts.setdefault((lines[start], lines[start + 1]), (i, start + 2))
            if (doc, stop) != (i, start + 2):
                gone |= set(range(max(start, min(stop, start + 2)) if doc == i else start, start + 2))
        got.append("\n".join(x for k, x in enumerate(lines) if k not in gone))
    return got


def test_repeats_in_random_lines_equal_plain_python(spark):
    pick = random.Random(8)
    blocks = [[f"line {pick.randrange(400)}" for _ in range(pick.choice((1, 2, 5, 30)))] for _ in range(60)]
    texts = ["\n".join(sum(pick.choices(blocks, k=pick.randint(1, 6)), [])) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats(texts)


def test_long_copies_go_by_chunks():
    passage = [f"line {i}" for i in range(200)]
    cuts = [{x[2]: x[1] - x[0] for x in repeated_lines._chunks("\n".join([*[f"own {i}"] * i, *passage, "end"]))} for i in (0, 1, 5)]
    shared = cuts[0].keys() & cuts[1].keys() & cuts[2].keys()
    assert len(shared) > 10 and sum(cuts[0][x] for x in shared) > 150


def test_unlike_passages_with_one_hash_stay(spark):
    texts = ["a\nb", "c\nd", "c\nd", "a\nb"]
    rows = [((x,), i, i, [(0, 2, 7, i == 0)]) for i, x in enumerate(texts)]
    marked = spark.createDataFrame(rows, "row struct<text string>, own_id long, own_hash long, "
                                         "marks array<struct<start long, stop long, hash long, is_first boolean>>")
    assert [(r.doc_id, r.spared) for r in repeated_lines._unlike_first(marked).collect()] == [(1, [0])]


def test_benchmark_items_are_found_with_edits(spark, odd, none):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(15, 50)))) for i in range(60)]
    docs = []
    for i, text in items:
        edited = text.split()
        for _ in range(len(edited) // 10):
            edited[pick.randrange(len(edited))] = "changed"
        docs.append((i, " ".join([*pick.choices(words, k=50), *edited, *pick.choices(words, k=50)]).upper()))
    docs += [(100 + i, " ".join(pick.choices(words, k=200))) for i in range(60)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "too short"), (None, "one two three four five six")], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for options in ({}, {"block_items": 20}):
        got = contamination.benchmark_matches(frame, benchmark, **options).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(60)]
        assert all(r.edits <= 0.2 * r.words for r in got)
    assert contamination.without_benchmark(frame, benchmark).count() == 60
    assert contamination.benchmark_matches(odd, benchmark).count() == 0
    assert contamination.benchmark_matches(none, benchmark).count() == 0 == contamination.benchmark_matches(frame, benchmark.limit(0)).count()


def test_benchmark_items_are_found_with_added_and_missing_words(spark):
    item = [f"w{i}" for i in range(20)]
    around = [f"v{i}" for i in range(60)]
    added = [*item[:5], "new", *item[5:10], "new", *item[10:15], "new", *item[15:]]
    missing = [x for i, x in enumerate(item) if i not in (4, 9, 14)]
    docs = [around[:30] + added + around[30:], around[:30] + missing + around[30:], item[:7] + item[8:], missing, added]
    frame = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.word, r.words, r.edits) for r in contamination.benchmark_matches(frame, benchmark).collect()}
    assert got == {0: (30, 23, 3), 1: (30, 17, 3), 2: (0, 19, 1), 3: (0, 17, 3), 4: (0, 23, 3)}


def test_nearest_passage_equals_the_table_of_distances():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
        return row[-1]

    pick = random.Random(9)
    for _ in range(300):
        item, text = (pick.choices(range(1, 5), k=pick.randint(2, most)) for most in (8, 14))
        edits, first, words = contamination.nearest_passage(item, text, 99)
        passages = [text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1)]
        assert edits == distance(item, text[first:first + words]) == min(distance(item, x) for x in passages)


def test_quality_model_on_ratings_it_has_not_seen(spark, small_dir, none):
    docs, labels = (spark.read.parquet(f"{small_dir}/{x}.parquet") for x in ("documents", "labels"))
    grades = quality.document_grades(labels)
    seen = F.col("doc_id") % 4 != 0
    got = quality.grade(docs, quality.train(docs, grades.filter(seen))).join(grades.filter(~seen), "doc_id").toPandas()
    assert (got[got.grade == 2].top_probability >= 0.5).mean() > 0.9
    assert got[got.grade == 2].expected_grade.mean() > got[got.grade < 2].expected_grade.mean() + 0.3
    blank = quality.grade(none, quality.train(none, grades))
    assert blank.count() == 0 and blank.columns[-2:] == ["expected_grade", "top_probability"]


def test_cumulative_model_orders_its_thresholds():
    numbers = np.random.default_rng(6)
    rows = [np.flatnonzero(numbers.random(40) < 0.2).astype("int32") for _ in range(2000)]
    hidden = np.array([(x < 5).sum() for x in rows])
    model = quality.fit(rows, np.where(hidden == 0, 2, np.where(hidden == 1, 1, 0)), 40)
    tails = model.tails(np.array([model.weights[x].sum() for x in rows]))
    assert (tails[:, 0] >= tails[:, 1]).all()
    assert ((tails[:, 1] > 0.5) == (hidden == 0)).mean() > 0.97


#: Made-up personal data, each with its pattern after replacement.
PERSONAL = {"name.29@mail.example.com": r"[a-z]{4}\.\d\d@mail\.example\.com", "+1 (988) 555-2485": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
            "4111111111111111": r"4\d{15}", "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}", "10.0.0.255": r"\d+\.\d+\.\d+\.\d+",
            "+19885552485": r"\+1[2-9]\d\d[2-9]\d{6}", "3782 822463 10005": r"3\d{3} \d{6} \d{5}", "2020-02-29": r"20\d\d-\d\d-\d\d", "31.12.1999": r"\d\d\.\d\d\.19\d\d", "078-05-1120": r"\d{3}-\d\d-\d{4}", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}"}


def test_personal_data_gets_valid_linked_pseudonyms(spark, odd, none):
    rows = [(i, f"x {v} y, {v}.") for i, v in enumerate(PERSONAL)]
    rows += [(100 + i, x) for i, x in enumerate(["4111111111111112", "300.1.1.1", "2021-02-30", "666-05-1120", "1 234 567", "v1.2.3"])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(frame, "key").collect()}
    for i, (value, form) in enumerate(PERSONAL.items()):
        assert value not in got[i]
        assert re.fullmatch(rf"x ({form}) y, \1\.", got[i]), got[i]
    assert [got[i] for i in range(100, 106)] == [x for i, x in rows[-6:]]
    digits = [int(x) for x in re.search(r"\d{16}", got[2])[0]][::-1]
    assert (sum(digits[::2]) + sum(2 * x - 9 * (x > 4) for x in digits[1::2])) % 10 == 0
    assert {r.text for r in pseudonyms.pseudonymize(odd, "key").collect()} == set(TEXTS)
    assert pseudonyms.pseudonymize(none, "key", "n").count() == 0


def test_one_row_of_a_group_stays_whatever_its_doc_id(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "v w x y z"), (None, "v w x y z"), (None, "one of its own kind")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, docs.distinct().filter("doc_id = 1 OR doc_id IS NULL").collect()))
    benchmark = spark.createDataFrame([(7, "v w x y z")], "item_id long, text string")
    assert [r.text for r in contamination.without_benchmark(docs, benchmark).filter("doc_id IS NULL").collect()] == ["one of its own kind"]


def test_good_documents_need_a_rating(odd, none):
    ratings = odd.select((F.col("start") + 1000).alias("doc_id"), F.lit(2).alias("grade"))
    for unknown in (ratings, ratings.limit(0)):
        with pytest.raises(ValueError):
            quality.select_good(odd, unknown)
        assert quality.select_good(none, unknown).count() == 0


def test_different_dates_get_different_pseudonyms(spark):
    days = "SELECT explode(sequence(DATE'1999-01-01', DATE'2004-12-31')) AS day UNION ALL SELECT make_date(1900 + 4 * id, 2, 29) FROM range(1, 25)"
    texts = spark.sql(days).select(F.explode(F.array(F.date_format("day", "MM/dd/yyyy"), F.date_format("day", "dd/MM/yyyy"))).alias("text")).distinct()
    got = pseudonyms.pseudonymize(texts.withColumn("before", F.col("text")), "key", "found").toPandas()
    assert got.text.nunique() == len(got) and (got.text == got.before).mean() < 0.1
    for before, after in zip(got.before, got.text):
        first, second, year = map(int, after.split("/"))
        month, day = (first, second) if int(before[:2]) <= 12 else (second, first)
        assert str(date(year, month, day)) and before[6:8] == after[6:8] and (first > 12) == (int(before[:2]) > 12)


def test_unassigned_area_codes_get_pseudonyms(spark):
    """The numbers are made up."""
    docs = spark.createDataFrame([(0, "+1 (017) 555-7713"), (1, "+1 117-555-7713"), (2, "(017) 555-7713")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "key").collect()}
    assert re.fullmatch(r"\+1 \([01]\d\d\) [2-9]\d\d-\d{4}", got[0]) and got[0] != "+1 (017) 555-7713"
    assert re.fullmatch(r"\+1 [01]\d\d-[2-9]\d\d-\d{4}", got[1]) and got[1] != "+1 117-555-7713"
    assert got[2] == "(017) 555-7713"


def test_pseudonyms_are_a_permutation(spark):
    choices = F.array(F.lit(5), F.lit(7), F.lit(4))
    rows = spark.range(140).select(F.array(F.col("id") % 5, F.floor(F.col("id") / 5) % 7, F.floor(F.col("id") / 35)).cast("array<int>").alias("x"))
    got = {tuple(r[0]) for r in rows.select(pseudonyms.permute(F.col("x"), choices, "key", "test")).collect()}
    assert len(got) == 140 and all(0 <= a < 5 and 0 <= b < 7 and 0 <= c < 4 for a, b, c in got)
