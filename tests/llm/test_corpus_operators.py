"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wakeline.llm import chat, decontamination, language, lines, mixing, pseudonyms, simhash, token_files, url_lists, vector_search

DOCUMENTS = "doc_id long, text string, lang string, source string, size string"
#: Every kind of odd text: missing, empty, blank, without letters, repeated, and very long.
ODD = [None, "", " \n\t", "12 34 !!", "same text here", "same text here", "É" * 3000, "word " * 30000]


def documents(spark, texts, langs=("en",), sources=("a",)):
    """Made-up documents with an extra column whose name some operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def made_words(seed, n, syllables=("ka", "lo", "mi", "tu", "re", "sa", "no", "vi")):
    pick = random.Random(seed)
    return ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(n)]


# Mixing


def test_mix_meets_targets(spark):
    texts = [" ".join(made_words(i, 5 + i % 200)) for i in range(3000)]
    docs = documents(spark, texts, sources=("a", "b", None, "c", "b", "b"))
    rows = mixing.mix_sources(docs).select("document.*", "source_size", "target", "copies", F.expr("size(split(document.text, ' ')) as n")).collect()
    assert len(rows) == 3000 and {r.size for r in rows} == {"own"}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.n
        taken[r.source] += r.n * r.copies
        target[r.source] = r.target
    # Sources weigh 5, 2, 1 and 5 in the order a, b, c, NULL; a and NULL stop at twice their size.
    total = 1.5 * sum(sizes.values())
    assert target["a"] == 2 * sizes["a"] and target[None] == 2 * sizes[None]
    rest = total - target["a"] - target[None]
    b = min(2 * sizes["b"], rest * 2 / 3)
    assert target["b"] == pytest.approx(b) and target["c"] == pytest.approx(min(2 * sizes["c"], rest - b))
    assert all(abs(taken[s] - target[s]) <= 210 for s in target)
    again = {r.document.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_mix_of_odd_and_no_rows(spark):
    docs = documents(spark, ODD, sources=(None, "b"))
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(docs).count() == len(ODD)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# SimHash


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    base = made_words(1, 400)
    texts = list(ODD) + [" ".join(made_words(i, 60)) for i in range(30)]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 7)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    one, two, three = (" ".join(made_words(seed, 60)) for seed in (1, 2, 3))
    rows = [(None, one), (None, one), (None, one.upper()), (1, two), (5, two), (5, three), (7, three), (7, three), (5, three)]
    docs = spark.createDataFrame([(*row, "en", "a", "own") for row in rows], DOCUMENTS)
    kept = simhash.drop_near_duplicates(docs).collect()
    assert len(kept) == 3 and {(r.doc_id, r.text.lower()) for r in kept} == {(None, one), (1, two), (5, three)}


def test_covering_masks_miss_no_pair():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        pick = random.Random(radius)
        for _ in range(2000):
            changed = sum(1 << bit for bit in pick.sample(range(64), radius))
            assert any(changed & mask == 0 for mask in masks)


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 8)
    pick = random.Random(4)
    values = {sum(1 << b for b in pick.sample(range(40), pick.randint(0, 3))) for _ in range(300)}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    from wakeline.operators.graph import connected_components

    found = {r.node: r.component for r in connected_components(links).collect()}
    group = {v: v for v in values}
    for _ in range(20):
        group = {v: min(group[w] for w in values if (v ^ w).bit_count() <= 2) for v in values}
    assert {v: found.get(v, v) for v in values} == group


# Language


@pytest.fixture(scope="module")
def pieces():
    return language.vocabulary()


def test_forward_sums_all_segmentations():
    segmenter = language.Segmenter(["▁", "a", "b", "ab", "▁a"])
    table = np.array([0, 0.01, 0.1, 0.2, 0.3, 0.4, 0.5])[:, None]
    # "▁ab" = ▁|a|b, ▁|ab, ▁a|b
    expected = 0.1 * 0.2 * 0.3 + 0.1 * 0.4 + 0.5 * 0.3
    assert np.exp(segmenter.log_probabilities(["ab"], table)["ab"][0]) == pytest.approx(expected)


def test_languages_of_held_out_documents(spark, pieces):
    kinds = {"xx": ("ka", "lo", "mi", "tu"), "yy": ("sch", "ein", "ung", "lo")}
    texts = [" ".join(made_words(i, 40, kinds[("xx", "yy")[i % 2]])) for i in range(200)]
    docs = documents(spark, texts, langs=("xx", "yy"))
    model = language.train(docs.filter("doc_id < 100"), pieces)
    rows = language.identify(docs.filter("doc_id >= 100"), model).select("document.*", "lang_pred", "score").collect()
    assert len(rows) == 100 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in rows)
    odd = {r.document.doc_id: (r.lang_pred, r.score) for r in language.identify(documents(spark, ODD), model).collect()}
    assert [odd[i] for i in range(4)] == [("und", 0.0)] * 4 and odd[6][0] in kinds
    nothing = language.train(docs.limit(0), pieces)
    assert {r.lang_pred for r in language.identify(docs.limit(5), nothing).collect()} == {"und"}


# Benchmark leaks


def test_leaks_are_found_and_clean_documents_left(spark):
    item, other = made_words(7, 60), made_words(8, 20)
    noise = [" ".join(made_words(100 + i, 80)) for i in range(20)]
    near = item[:2] + ["changed"] + item[3:]
    texts = [*noise, noise[0] + " " + " ".join(item).upper() + " " + noise[1], " ".join(near), " ".join(item[:30]), *ODD]
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short"), (None, "")], "item_id long, text string"
    )
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {20, 21} and found[20].similarity == 1 and found[20].start == 80 and found[21].item_id == 1
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 2
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


# Token files


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "a  b", " a\n b ", "it's  \n\n x", "<|endoftext|> y", "word, word. \0 z"] + [" ".join(made_words(i, 50)) for i in range(50)]
    folder = str(tmp_path / "tokens")
    shards = token_files.write_token_files(documents(spark, texts), folder, path, end_id=2, length=64)
    found = sorted(token_files.read_documents(spark, shards, folder).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(found, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = shards.orderBy("shard").first()
    shard = token_files.Shard(folder, first["name"])
    sequences = [shard.sequence(i) for i in range(len(shard))]
    assert all(ids.size == mask.size == 64 for ids, mask in sequences)
    assert sum(int(mask.sum()) for _, mask in sequences) == first["n_tokens"]
    assert token_files.tokenize(documents(spark, []), path, 2).count() == 0


# Chat


def test_chat_texts_come_back(spark):
    # Made up for the test: texts that look like markers or end in escape characters.
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", "</turn>\n<turn x>\\"), (1, 2, "assistant", "\\### Assistant: </turn> ok"),
        (2, 0, "assistant", "first"), (3, 0, "user", None), (3, 1, "assistant", "<end>"), (4, None, None, "x"), (4, 1, "ro<turn>le", ""),
    ]
    segments = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat.describe_formatted(segments).collect()}
    for conv_id in (1, 2, 3, 4):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
        loss = "".join(t for r, t in own if r == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(own) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert [found[c].valid for c in (1, 2, 3, 4)] == [True, False, True, False]
    text = "".join(r.text for r in segments.filter("conv_id = 1").orderBy("place").collect())
    assert text.replace("\\\\", "").replace("\\<", "").count("</turn>") == 3


# URL lists


def test_captures_are_judged_by_the_list_of_their_day(spark):
    changes = [
        ("bad.example", "2024-01-10", True), ("bad.example", "2024-02-01", False), ("Bad.Example.", "2024-03-01", True),
        ("x.bad.example", "2024-01-20", True), (None, "2024-01-01", True), ("other.example", None, True),
    ]
    changes = spark.createDataFrame(changes, "entry string, day string, listed boolean").withColumn("changed_at", F.to_timestamp("day"))
    cases = [
        ("http://bad.example/a", "2024-01-09", 0), ("http://bad.example/a", "2024-01-10", 1), ("https://u@X.BAD.example.:80/?q", "2024-01-25", 2),
        ("http://x.bad.example", "2024-02-01", 1), ("http://bad.example", "2024-02-01", 0), ("http://notbad.example", "2024-01-15", 0),
        ("http://bad.example", "2030-01-01", 1), (None, "2024-01-15", 0), ("", "2024-01-15", 0), ("http://bad.example", None, 0), ("no url", "2024-01-15", 0),
        ("http://" + "a." * 5000 + "bad.example/", "2024-01-15", 1),
    ]
    captures = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "page_id long, url string, day string, entries long")
    judged = url_lists.judge_captures(captures.withColumn("fetched_at", F.to_timestamp("day")), changes).collect()
    assert {r.capture.page_id: r.entries for r in judged} == {i: c[2] for i, c in enumerate(cases)}
    assert all(r.blocked == (r.entries > 0) for r in judged)


# Vector search


@pytest.mark.parametrize("scale", [1, 1 << 24])
def test_top_matches_are_exact(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    pick = np.random.default_rng(2)
    vectors = (pick.integers(-3, 4, (300, 8)) * scale).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000, None), (1001, [scale])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_matches(table, table.filter("vec_id % 20 = 0"), 7).collect()
    full = {i: [*v, *[0] * (8 - len(v))] for i, v in rows if v}
    expected = set()
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(full[q], v)), i) for i, v in full.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, start=1)}
    assert {tuple(r) for r in found} == expected
    assert vector_search.top_matches(table.limit(0), table, 7).count() == 0


def test_very_large_components_do_not_spoil_the_ranking(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    vectors = np.random.default_rng(5).integers(-(10**9), 10**9, (300, 16)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    found = vector_search.top_matches(table, table.filter("vec_id % 20 = 0"), 7).collect()
    expected = set()
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, start=1)}
    assert {tuple(r) for r in found} == expected


def test_products_out_of_range_keep_their_side():
    products = vector_search._products(np.array([[3 << 40, 3]]), np.array([[3 << 40, 0], [-(3 << 40), 5], [2, 5]]))
    assert products.tolist() == [[vector_search.LARGEST, -vector_search.LARGEST, (6 << 40) + 15]]


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [i % 7, i % 11]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_matches(table, table.filter("vec_id = 20"), 5).collect()
    repeated = table.unionByName(table).unionByName(table)
    assert len(found) == 5 and vector_search.top_matches(repeated, repeated.filter("vec_id = 20"), 5).collect() == found
    other = spark.createDataFrame([(20, [-1, 0])], table.schema)
    both = vector_search.top_matches(table, table.filter("vec_id = 20").unionByName(other), 5).collect()
    assert len(both) == 10 and set(found) < set(both)
    assert {r.vec_id for r in set(both) - set(found)} == {0, 7, 14, 21, 28}


def test_vectors_with_missing_values_take_no_part(spark):
    rows = [([0.5, -0.01],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(vector_search.whole_steps(F.col("v"), 64)).collect()] == [[32, -1], None, None, None, None]


# Lines


def brute_clean(texts, among=None):
    key = lambda line: line.strip(lines.BLANKS).translate(str.maketrans(lines.UPPER, lines.LOWER))
    held = defaultdict(set)
    for i, text in (among or texts).items():
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    last = {k: max(v) for k, v in held.items() if len(k) >= 40 and len(v) >= 5}
    return {i: "\n".join(x for x in (t or "").split("\n") if last.get(key(x), i) == i) for i, t in texts.items()}


def test_lines_go_and_come_back(spark):
    shared = ["É" + "Shared Line " * 5, "another shared line " * 3, "short shared"]
    pick = random.Random(3)
    texts = {i: "\n".join([f"own line {i} " * 6, *pick.choices(shared, k=3), " \t" + shared[0].replace("S", "s"), ""]) for i in range(12)}
    texts |= {12 + i: text for i, text in enumerate(ODD)}
    frame = lambda some: spark.createDataFrame([(i, t, "own") for i, t in some.items()], "doc_id long, text string, n_lines string")
    first, second = {i: t for i, t in texts.items() if i % 2}, {i: t for i, t in texts.items() if i % 2 == 0}
    index = lines.LineIndex(spark)
    index.add(frame(first))
    index.add(frame(second))
    assert {r.doc_id: r.text for r in index.clean(frame(texts)).collect()} == brute_clean(texts)
    gone = {i: t for i, t in texts.items() if i < 9}
    index.remove(frame(gone))
    left = {i: t for i, t in texts.items() if i >= 9}
    assert {r.doc_id: r.text for r in index.clean(frame(left)).collect()} == brute_clean(left)


def test_cuckoo_filter_never_misses():
    held, pick = lines.CuckooFilter(), random.Random(1)
    keys = [pick.getrandbits(63) - (1 << 62) for _ in range(5000)]
    for key in keys:
        held.add(key)
    for key in keys[:2500]:
        held.remove(key)
    again = lines.CuckooFilter(held.to_bytes())
    assert again.may_hold(np.array(keys[2500:])).all() and again.may_hold(np.array(keys[:2500])).mean() < 0.01


# Pseudonyms


def test_pseudonyms_keep_format_and_links(spark):
    # Made up for the test: none of these belongs to a person or a card.
    texts = [
        "card 4111111111111111 again 4111 1111 1111 1111, not 4111111111111112", "on 2021-02-28, not 2021-02-30, 28/02/2021",
        "from 10.0.0.1 not 300.1.1.1 nor 1.2.3.4.5", "call +1 (017) 555-7713", "mail some.one@mail.example.com", *ODD,
    ]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key1").collect()}
    card = rows[0].text.split()
    digits = card[1]
    check = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    assert len(digits) == 16 and digits != "4111111111111111" and check % 10 == 0
    assert "".join(card[3:7]).strip(",") == digits and card[-1] == "4111111111111112"
    words = rows[1].text.replace(",", "").split()
    assert words[3] == "2021-02-30" and words[4].split("/") == words[1].split("-")[::-1] and words[1] != "2021-02-28"
    assert "10.0.0.1 " not in rows[2].text and rows[2].text.endswith("not 300.1.1.1 nor 1.2.3.4.5")
    assert rows[3].text.startswith("call +1 (") and "555-7713" not in rows[3].text and "example.com" not in rows[4].text
    assert [rows[i].n_replaced for i in range(5)] == [2, 2, 1, 1, 1]
    assert [rows[5 + i].text for i in range(len(ODD))] == ODD


def test_long_numbers_after_a_plus_are_replaced(spark):
    # Made up for the test: no such phone numbers exist.
    texts = ["+" + "1234567890" * 2 + "123"[:n] for n in range(4)] + ["+" + "9" * 19]
    rows = pseudonyms.pseudonymize(documents(spark, texts), "key1").orderBy("doc_id").collect()
    for old, row in zip(texts, rows, strict=True):
        assert row.n_replaced == 1 and len(row.text) == len(old) and row.text[:4] == old[:4] and row.text[4:] != old[4:]


def test_cards_are_found_beside_other_digits(spark):
    # Made up for the test: well-known sample numbers, no real cards or phones.
    card, phone = "4111 1111 1111 1111", "+1 (017) 555-7713"
    texts = [
        card, phone, f"04/2027 {card}", f"{phone} {card}", f"12 {card} 345", f"+1 5551 {card}", f"+1 {card}",
        "3782 822463 10005", "3782-822463-10005", "378282246310005", "+49 4222222222222", "1234 5678 9012 3456 7890",
        "6304 0000 0000 0001 008",
    ]
    new = [r.text for r in pseudonyms.pseudonymize(documents(spark, texts), "key1").orderBy("doc_id").collect()]
    assert new[0] != card and new[1] != phone
    assert new[2:7] == [f"04/2027 {new[0]}", f"{new[1]} {new[0]}", f"12 {new[0]} 345", f"+1 5551 {new[0]}", f"+1 {new[0]}"]
    assert new[7] != texts[7] and new[7].replace(" ", "-") == new[8] and new[8].replace("-", "") == new[9]
    assert new[10].startswith("+49 ") and new[10] != texts[10] and new[11] == texts[11] and new[12][-3:] != texts[12][-3:]


def test_permutation_is_one_to_one(spark):
    sql = pseudonyms._feistel("id", "17L", "4297L", "k", "t")
    assert spark.range(17 * 4297).selectExpr(f"{sql} as p").agg(F.count_distinct("p"), F.min("p"), F.max("p")).first()[:] == (73049, 0, 73048)
