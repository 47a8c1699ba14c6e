"""Sharding, mixing, quality rules, license scans and benchmark leaks on small built tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_into_shards, mix_by_source
from palestra.llm.contamination import distance_within, leaks, without_leaks
from palestra.llm.licenses import TEMPLATES, scan_licenses
from palestra.llm.mixing import mix_sources, one_cycle, slots_per_cycle
from palestra.llm.quality import quality_verdicts, text_statistics, without_poor_texts
from palestra.llm.sharding import hilbert_index, hilbert_shards
from tests.llm.rows import ODD, documents, prose


@pytest.mark.parametrize("bits, columns", [(1, 2), (3, 2), (2, 3), (2, 4)])
def test_curve_visits_each_cell_once_and_steps_to_neighbours(bits, columns):
    order = sorted(product(range(1 << bits), repeat=columns), key=lambda p: hilbert_index(p, bits))
    assert [hilbert_index(p, bits) for p in order] == list(range(len(order)))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in pairwise(order))


@pytest.mark.parametrize("texts", [ODD, [(1, None)], []])
def test_shards_are_even_and_slots_gapless(spark, texts):
    docs = documents(spark, texts)
    rows = hilbert_shards(docs, ["lang", "source", "n_chars"], ["doc_id"], shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts)
    assert not rows or max(sizes.values()) - min(sizes[i] for i in range(4)) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_shards_cover_small_ranges_of_each_column(spark):
    grid = spark.range(64 * 64).select(F.expr("id div 64").alias("a"), F.expr("id % 64").alias("b"))
    found = hilbert_shards(grid, ["a", "b"], ["a", "b"], shards=16).groupBy("shard").agg(F.expr("max(a) - min(a)").alias("a"), F.expr("max(b) - min(b)").alias("b")).collect()
    assert all(r.a <= 20 and r.b <= 20 for r in found)


def test_mix_keeps_each_source_within_one_block_of_its_share(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6000, "a").when(F.col("id") < 8500, "b").alias("source"))
    rows = mix_sources(docs, "source", "doc_id", {"a": 5, "b": 3}, block=4).orderBy("position").collect()
    assert sorted(r.doc_id for r in rows) == list(range(9000)) and [r.position for r in rows] == list(range(9000))
    shares, seen, sizes = {"a": 5 / 11, "b": 3 / 11, None: 3 / 11}, Counter(), {"a": 6000, "b": 2500, None: 500}
    for i, r in enumerate(rows, 1):
        seen[r.source] += 1
        if any(seen[s] == n for s, n in sizes.items()):
            break
        assert all(abs(seen[s] - i * share) < 4 for s, share in shares.items())


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, "c": 3}, {"a": 0.1, "b": 0.7, "c": 0.2, "d": 3**0.5}, {"big": 100_000, "small": 7, "tiny": 1}, {str(i): 1 + i % 7 for i in range(5000)}])
def test_shares_never_drift(weights):
    """After each cycle all sources have their exact number of slots, and within it none is a block away from its share."""
    slots = slots_per_cycle(weights)
    cycle, whole = sum(slots.values()), sum(weights.values())
    assert all(abs(slots[s] / cycle - w / whole) < 1 / (1 << 16) for s, w in weights.items())
    order = one_cycle(slots)
    assert Counter(order) == slots
    seen = dict.fromkeys(slots, 0)
    for i, s in enumerate(order):
        assert i * slots[s] < (seen[s] + 1) * cycle  # not behind just before it gets the slot
        seen[s] += 1
        assert (seen[s] - 1) * cycle < (i + 1) * slots[s]  # not ahead just after


def test_stages_leave_other_columns_alone(spark):
    names = ["_id", "_doc", "_source", "_rank", "_block", "_place", "_piece", "_start", "_all", "row", "key", "rank", "place", "order0", "all"]
    docs = documents(spark, [(i, prose(i, 60)) for i in range(40)]).withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    items = spark.createDataFrame([(1, prose(900, 20))], "item_id long, text string")
    for out in (mix_sources(docs, "source", "doc_id"), hilbert_shards(docs, ["lang", "n_chars"], ["doc_id"]).withColumn("shard", F.lit("s")), without_leaks(docs, items)):
        assert out.select(*docs.columns).exceptAll(docs).count() == 0 and out.count() == 40


def test_leaking_rows_go_whatever_their_ids(spark):
    item, clean = prose(900, 20), prose(901, 50)
    docs = documents(spark, [(None, f"{clean} {item}"), (1, f"{item} {clean}"), (1, clean), (None, clean), (2, None)])
    kept = without_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, clean), (None, clean), (2, None)], key=str)


@pytest.mark.parametrize("texts", [ODD, [(1, None)], []])
def test_mix_of_odd_rows_is_whole(spark, texts):
    rows = mix_sources(documents(spark, texts), "source", "doc_id").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts)
    assert len({r.position for r in rows}) == len(rows)


def test_shards_of_the_pipeline_follow_the_mix(spark):
    docs = documents(spark, [(i, prose(i, 5 + i % 40)) for i in range(600)] + ODD)
    mixed = mix_by_source(spark, docs, "").cache()
    rows = cut_into_shards(spark, mixed, "").collect()
    assert Counter((r.doc_id, r.text, r.position) for r in rows) == Counter((r.doc_id, r.text, r.position) for r in mixed.collect())
    shards = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.position):
        shards[r.shard].append(r.slot)
    assert len(shards) == 24 and all(slots == list(range(len(slots))) for slots in shards.values())


def test_learned_rules_reject_held_out_junk_and_keep_prose(spark):
    good = [(i, prose(i, 60 + i % 50)) for i in range(400)]
    junk = [(1000 + i, " ".join(w + "#%&" for w in prose(i, 70).split())) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + junk if i % 2], "doc_id long, quality int")
    rows = quality_verdicts(documents(spark, good + junk), labels).where("doc_id % 2 = 0").collect()
    assert sum(r.kept == (r.doc_id < 1000) for r in rows) >= 0.98 * len(rows)
    kept = without_poor_texts(documents(spark, good + junk), labels)
    assert kept.columns == documents(spark, []).columns
    assert {r.doc_id for r in kept.collect() if r.doc_id % 2 == 0} == {r.doc_id for r in rows if r.kept}


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(1, 0), (1, 1), (None, 0)], "doc_id long, quality int")
    rows = quality_verdicts(documents(spark, ODD), labels).collect()
    assert len(rows) == len(ODD)
    assert all(r.n_words == r.word_chars == 0 and r.base_failed and not r.kept for r in rows if r.doc_id in (1, 2, 3))
    assert quality_verdicts(documents(spark, []), labels).count() == 0


def test_repeats_are_counted_over_the_whole_text(spark):
    r = text_statistics(documents(spark, [(1, "a b c d a b c\nx\na b c d a b c\nx\nx\n\n | #")])).first()
    assert (r.n_words, r.n_dup_lines, r.n_symbols, r.n_repeat_words) == (19, 3, 2, 16)


def test_license_scan(spark):
    texts = [
        (1, "Text.\nThis work is licensed under the GNU\tGENERAL Public-License, version 3. The MIT License."),
        (2, "permission is hereby granted free of charge, to any person who obtains a copy of this software"),
        (3, "The summit license. CC-BYK"),
        (4, None),
        (5, ""),
        (6, "cc cc by by CC  BY"),
    ]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels, found[1].labels) == (2, 7, 14, "gpl,mit", "gpl,gpl-3.0,mit")
    assert (found[2].n_base, found[2].labels) == (0, "mit") and 0.8 <= found[2].score < 1
    assert [found[i].n_base for i in (3, 4, 5, 6)] == [0, 0, 0, 2]
    assert (found[4].n_words, found[4].first_word, found[4].labels, found[4].score) == (0, None, "", 0)


def test_license_notices_over_several_lines_and_sentences(spark):
    texts = [
        (1, "A book. All rights reserved. No part of this book may be copied."),
        (2, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"),
        (3, "all roads here have old rights of way that were reserved"),
        (4, prose(1, 50) + "\nReleased under\nthe MIT\n\nlicence. " + prose(2, 50)),
        (5, "All rights reserved. No part of this publication may be\nreproduced without permission."),
    ]
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {1: ("all-rights-reserved", 1), 2: ("bsd", 1), 3: ("", 0), 4: ("mit", 0.8), 5: ("all-rights-reserved", 1)}


def test_license_matches_equal_a_plain_comparison_of_all_runs(spark):
    pick = random.Random(5)
    notices = [words for words in (re.findall(r"[a-z0-9]+", text.lower()) for _, text in TEMPLATES)]
    texts = [(0, None), (1, ""), (2, TEMPLATES[-2][1].upper())]
    for i in range(3, 60):  # made-up texts around notices with lost, foreign and misplaced words
        words = [w for w in pick.choice(notices) if pick.random() > 0.12]
        for _ in range(pick.randint(0, 6)):
            words.insert(pick.randint(0, len(words)), pick.choice(["other", "license", "the", "software", "und"]))
        texts.append((i, prose(i, 20) + "\n" + ". ".join(" ".join(words[k:k + 9]) for k in range(0, len(words), 9)) + " " + prose(i + 100, 5)))

    def plainly(text: str) -> tuple[set, float]:
        tokens, labels, best = re.findall(r"[a-z0-9]+", (text or "").lower()), set(), 0.0
        for (label, _), notice in zip(TEMPLATES, notices):
            length = int(len(notice) / 0.8 + 1e-9)
            share = max((len(set(notice) & set(tokens[k:k + length])) / len(set(notice)) for k in range(len(tokens))), default=0)
            if share >= 0.8 - 1e-9:
                labels.add(label)
                best = max(best, share)
        return labels, best

    found = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    for i, text in texts:
        labels, best = plainly(text)
        assert set(filter(None, found[i].labels.split(","))) == labels | set(filter(None, found[i].base_labels.split(","))), text
        assert found[i].score == pytest.approx(1.0 if found[i].n_base else best)


def _edits(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    for seed in range(60):
        item, text = prose(seed, 1 + seed % 13).encode(), (prose(seed + 1, 9) + prose(seed, 1 + seed % 13)[3:-2] + prose(seed + 2, 5)).encode()
        assert distance_within(item, text) == _edits(item, text)


def test_leaks_with_errors_are_found_and_others_not(spark):
    items = [(i, prose(100 + i, 25)) for i in range(40)] + [(90, None), (91, " "), (0, prose(100, 25))]
    docs, want = list(ODD), {}
    for i in range(40):
        text = list(items[i][1])
        for k in range(i % 12):
            text[(k * 17 + 5) % len(text)] = "~"
        docs.append((200 + i, prose(300 + i, 30) + " \n" + "".join(text).upper().replace(" ", "\n ") + " " + prose(400 + i, 30)))
    joined = {i: " ".join((t or "").lower().split()).encode() for i, t in docs if i and i >= 200}
    for (i, item), (d, text) in product(items[:40], joined.items()):
        if d == 200 + i and (n := _edits(item.encode(), text)) <= int(0.05 * len(item)):
            want[d, i] = n
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.distance for r in leaks(documents(spark, docs), table).collect()} == want
    left = without_leaks(documents(spark, docs), table).collect()
    assert Counter(r.doc_id for r in left) == Counter(i for i, _ in docs if i not in {d for d, _ in want})
    assert leaks(documents(spark, docs), table.limit(0)).count() == leaks(documents(spark, []), table).count() == 0
