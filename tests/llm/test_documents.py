import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from channelhouse.llm import decontamination, hashing, licences, pieces, quality, sharding, surrogates, toxicity
from channelhouse.llm.queries import model_path


def test_shards_are_even_and_slots_have_no_gaps(spark, frame):
    rnd = random.Random(1)
    rows = [(i, "x" * rnd.randrange(2000)) for i in range(3000)] + [(5000, None), (None, "a")]
    got = sharding.sharded(frame(rows), 7).toPandas()
    assert len(got) == len(rows)
    by_shard = got.groupby("shard")
    assert by_shard["size"].sum().max() < 1.01 * by_shard["size"].sum().min()
    assert all(sorted(g.position) == list(range(len(g))) for _, g in by_shard)
    assert got[got.doc_id == 5000]["size"].item() == sharding.ROW_BYTES
    assert sharding.sharded(frame([]), 7).count() == 0


def test_rebalancing_moves_few_slots(spark):
    loads = spark.range(512).select(F.col("id").cast("int").alias("virtual_slot"),
                                    (1000 + F.col("id") % 7).alias("bytes"), F.lit(1).alias("rows"))
    first = sharding.rebalanced(sharding.first_map(spark, 8, 512), loads, 8).cache()
    grown = sharding.rebalanced(first, loads, 9)
    moved = first.alias("a").join(grown.alias("b"), "virtual_slot").where("a.shard <> b.shard")
    assert grown.count() == 512 and {r.version for r in grown.collect()} == {2}
    assert moved.count() <= 512 / 9 + 9
    assert all(r["count"] in range(54, 60) for r in grown.groupBy("shard").count().collect())


def test_pieces_equal_the_tokenizer_library():
    path = model_path()
    transducer = pieces.Transducer(pieces.read_rules(path))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(2)
    texts = ["".join(rnd.choice("abcdeth  \n\tßé漢😀.,12") for _ in range(rnd.randrange(80))) for _ in range(2000)]
    for text in [*texts, "Hello  world, " * 50, " " * 70, ""]:
        ids = transducer.encode(text)
        assert ids.tolist() == library.encode(text)
        assert transducer.decode(ids) == text


def test_encoding_of_odd_rows(frame, odd_rows):
    got = pieces.encoded(frame(odd_rows), model_path()).collect()
    assert sorted(r.text for r in got) == sorted(text or "" for _, text in odd_rows)
    assert all(r.n_tokens == len(r.ids) for r in got)


def test_licence_notices(frame, odd_rows):
    rows = [(1, "Released under the MIT License. Under the mit license!"), (2, "unlicensed summit license"),
            (3, "This work is licensed under the GNU General Public License, version 3."),
            (4, "licensed under CC BY-NC-SA 4.0")]
    got = {r.doc_id: r for r in licences.scan_licences(frame(rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 5, "mit")
    assert (got[2].labels, got[2].first_word, got[2].score) == ("", None, 0.0)
    assert (got[3].base_labels, got[3].labels) == ("", "gpl-3")
    assert (got[4].base_labels, got[4].labels) == ("cc-by-nc", "cc-by-nc,cc-by-nc-sa")
    assert licences.scan_licences(frame(odd_rows)).count() == len(odd_rows)


# A notice by full name and one by short name for each licence.
NOTICES = {
    "mit": ("SPDX-License-Identifier: MIT", "under the Expat license"),
    "apache-2": ("SPDX-License-Identifier: Apache-2.0", "licensed under the ASL 2.0"),
    "apache-1": ("under the Apache License, version 1.1", "SPDX-License-Identifier: Apache-1.1"),
    "gpl-2": ("under the GNU General Public License v2", "SPDX-License-Identifier: GPL-2.0-or-later"),
    "gpl-3": ("SPDX-License-Identifier: GPL-3.0-only", "available under GPLv3"),
    "gpl": ("under the GNU General Public License", "licensed under the GPL"),
    "lgpl-2.1": ("under the GNU Lesser General Public License v2.1", "SPDX-License-Identifier: LGPL-2.1"),
    "lgpl-3": ("under the GNU Lesser General Public License (LGPL) version 3", "under LGPLv3"),
    "lgpl": ("under the GNU Lesser General Public License", "under the LGPL"),
    "agpl-3": ("under the GNU Affero General Public License v3", "SPDX-License-Identifier: AGPL-3.0"),
    "agpl": ("under the GNU Affero General Public License", "under the AGPL"),
    "bsd-2": ("under the simplified BSD license", "SPDX-License-Identifier: BSD-2-Clause"),
    "bsd-3": ("under the 3-clause BSD license", "SPDX-License-Identifier: BSD-3-Clause"),
    "bsd": ("under a BSD-style license", "BSD license"),
    "mpl-2": ("under the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "mpl-1.1": ("under the Mozilla Public License 1.1", "SPDX-License-Identifier: MPL-1.1"),
    "epl-2": ("under the Eclipse Public License v2.0", "SPDX-License-Identifier: EPL-2.0"),
    "epl-1": ("under the Eclipse Public License 1.0", "SPDX-License-Identifier: EPL-1.0"),
    "cddl-1": ("under the Common Development and Distribution License", "SPDX-License-Identifier: CDDL-1.0"),
    "isc": ("under the ISC license", "SPDX-License-Identifier: ISC"),
    "zlib": ("under the zlib/libpng license", "SPDX-License-Identifier: Zlib"),
    "boost-1": ("under the Boost Software License, Version 1.0", "SPDX-License-Identifier: BSL-1.0"),
    "artistic-2": ("under the Artistic License 2.0", "SPDX-License-Identifier: Artistic-2.0"),
    "eupl-1.2": ("under the European Union Public Licence", "SPDX-License-Identifier: EUPL-1.2"),
    "ofl-1.1": ("under the SIL Open Font License", "SPDX-License-Identifier: OFL-1.1"),
    "gfdl": ("under the GNU Free Documentation License", "SPDX-License-Identifier: GFDL-1.3"),
    "unlicense": ("released under the Unlicense", "SPDX-License-Identifier: Unlicense"),
    "wtfpl": ("under the WTFPL", "SPDX-License-Identifier: WTFPL"),
    "cc0-1": ("under CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
    "odbl": ("under the Open Database License", "SPDX-License-Identifier: ODbL-1.0"),
}


def test_each_licence_is_found_by_its_names():
    assert NOTICES.keys() == {label for label, *_ in licences.NAMES}
    got = {notice: licences.scan(f"Foo. {notice}. Bar")["labels"] for own in NOTICES.values() for notice in own}
    assert got == {notice: label for label, own in NOTICES.items() for notice in own}


def test_licence_texts_are_known_by_their_sentences():
    texts = {"Permission is hereby granted, free of charge, to any person obtaining a copy of this": "mit",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted": "isc",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
             "This is free and unencumbered software released into the public domain.": "unlicense",
             "Permission is hereby granted to leave": "", "redistribution and use of land": ""}
    assert {text: licences.scan(text)["labels"] for text in texts} == texts


def test_leaks_equal_a_text_search(spark, frame, odd_rows):
    rnd = random.Random(4)
    items = [" ".join(f"w{rnd.randrange(900)}" for _ in range(rnd.randrange(6, 70))) for _ in range(60)]
    benchmark = spark.createDataFrame([*enumerate(items), (None, "a b"), (99, None)], "item_id bigint, text string")
    rows, want = [], set()
    for i in range(200):
        words = [f"w{rnd.randrange(900)}" for _ in range(rnd.randrange(0, 400))]
        if i % 4 == 0:
            item = rnd.randrange(60)
            at = rnd.randrange(len(words) + 1)
            words[at:at] = items[item].upper().split()
            want.add((i, item))
        rows.append((i, ", ".join(words)))
    got = decontamination.leaks(frame(rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    clean = decontamination.without_leaks(frame(rows), benchmark)
    assert clean.count() == 150 and clean.columns == frame(rows).columns
    assert decontamination.leaks(frame(odd_rows), benchmark).count() == 0
    assert decontamination.leaks(frame(odd_rows), benchmark.limit(0)).count() == 0


def test_edited_items_are_found_as_by_brute_force(spark, frame):
    rnd = random.Random(5)
    items = [[f"w{rnd.randrange(900)}" for _ in range(rnd.choice([15, 50, 59, 100]))] for _ in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    rows, texts = [], []
    for i in range(400):
        item = list(items[i % 40])
        at = rnd.randrange(len(item))
        item[at:at + rnd.randrange(3)] = [f"x{i}"] * rnd.randrange(1 + len(item) // 12)
        texts.append([*(f"y{rnd.randrange(900)}" for _ in range(rnd.randrange(30))), *item, *["z"] * (i % 3 * 20)])
        rows.append((i, " ".join(texts[-1])))
    batch, = decontamination.prepare(benchmark)
    known = {i: np.frombuffer(w, dtype=np.uint64) for i, w in zip(batch.ids, batch.words)}
    want = {}
    for i, text in rows:
        words = hashing.words([text.encode()], hashing.LETTER_RUNS).hash
        item = known[i % 40]
        bags = (decontamination._runs(words[k:k + len(item)]) for k in range(len(words)))
        best = max(decontamination.similarity(bag, decontamination._runs(item), batch.weights, batch.most)
                   for bag in bags)
        if best >= 0.8:
            want[i, i % 40] = round(best, 9)
    found = decontamination.leaks(frame(rows), benchmark).collect()
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found}
    assert got == want and 100 < len(want) < 400


# Personal data below is made up for the test.
def test_surrogates_keep_type_identity_and_distinctness(frame, odd_rows):
    rows = [(1, "Write to Jo.Doe@mail.example.com or +1 (555) 123-4567."),
            (2, "jo.doe@mail.example.com, card 4111111111111111, host 10.1.2.3"), (3, "Mrs. Anna Berg met Mr Berg."),
            *((i, f"user{i}@mail.example.com") for i in range(10, 400))]
    got = {r.doc_id: r for r in surrogates.with_surrogates(frame(rows), b"key").collect()}
    parts = [[r.text[e.start:e.start + e.length] for e in r.entities] for r in (got[1], got[2], got[3])]
    assert parts[0][0].lower() == parts[1][0] != "jo.doe@mail.example.com"
    card = parts[1][1]
    assert card != "4111111111111111" and int(card[-1]) == surrogates._luhn(card[:-1])
    assert parts[2][0].split()[1] == parts[2][1] != "Berg"
    assert len({got[i].text for i in range(10, 400)}) == 390
    assert surrogates.with_surrogates(frame(odd_rows), b"key").where("n_entities > 0").count() == 0


# Personal data below is made up for the test.
def test_spellings_of_one_entity_share_a_surrogate_and_others_do_not(frame):
    rows = [(1, "at 1.02.3.4 now"), (2, "at 1.2.3.4 now"), (3, "call +47 12 34 56 78"), (4, "call 471-234-5678"),
            (5, "Mr MUÇAÇEÑI"), (6, "Mr Muçaçeñi"), (7, "İAB@mail.example.com"), (8, "İab@mail.example.com")]
    got = {r.doc_id: r.text for r in surrogates.with_surrogates(frame(rows), b"key", tries=1).collect()}
    assert got[1] == got[2] != "at 1.2.3.4 now"
    assert "".join(filter(str.isdigit, got[3])) != "".join(filter(str.isdigit, got[4]))
    assert got[5].lower() == got[6].lower() and got[7].lower() == got[8].lower()


# The persons below are made up for the test.
def test_names_without_a_title_get_the_surrogate_of_the_titled_name(frame):
    text = "Berg? Yes: Mrs. Anna Berg arrived. Berg said ANNA BERG and Annas car, berg.anna@mail.example.com, Bergen."
    got, = surrogates.with_surrogates(frame([(1, text)]), b"key").collect()
    anna, berg = (surrogates.LETTERS.findall(got.text)[k] for k in (3, 4))
    assert not {"Anna", "Berg"} & {anna, berg}
    assert got.text.startswith(f"{berg}? Yes: Mrs. {anna} {berg} arrived. {berg} said "
                               f"{anna.upper()} {berg.upper()} and {anna}s car, ")
    assert got.text.endswith(", Bergen.") and got.n_entities == 7


# Personal data below is made up for the test.
def test_entities_never_overlap_and_equal_a_comparison_of_all_pairs():
    parts = ["a.b@mail.example.com", "078-05-1120", "4111 1111 1111 1111", "555-123-4567", "10.1.2.3", "token=abcdef12",
             "Mr Berg", "+47 12 34 56 78", "12-34-5678", "x"]
    rnd = random.Random(6)
    for _ in range(300):
        text = rnd.choice([" ", ", ", "-"]).join(rnd.choices(parts, k=12))
        want = []
        for kind in surrogates.KINDS:
            want += [m.span(1) for m in kind.pattern.finditer(text)
                     if not any(a < m.end(1) and m.start(1) < b for a, b in want)]
        got = [(e.start, e.end) for e in surrogates.entities(text)]
        assert set(want) <= set(got) and all(a[1] <= b[0] for a, b in zip(got, got[1:]))
    new, spans = surrogates.replaced("SSN 078-05-1120.", b"key")
    assert [s["kind"] for s in spans] == ["social"] and new != "SSN 078-05-1120." and new[7] == new[10] == "-"


def test_permutation_is_one_cycle_free_of_fixed_points():
    for size in (2, 3, 10, 97, 1000):
        moved = [surrogates.Permutation(b"k", "d", size)(i) for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(a != b for a, b in enumerate(moved))


def test_classifiers_on_held_out_labels(spark, data_root, frame, odd_rows):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.quality_scores(docs, labels).join(labels, "doc_id").where("held_out and quality is not null")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    held = quality.held_out(F.col("doc_id"))
    toxic = toxicity.toxicity_scores(docs, labels.where(~held)).withColumnRenamed("toxic", "found")
    right = toxic.join(labels.where(held & F.col("toxic").isNotNull()), "doc_id").select(
        F.avg((F.col("found") == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    for score in (quality.quality_scores, toxicity.toxicity_scores):
        assert score(frame(odd_rows), labels.limit(0)).count() == len(odd_rows)


def test_model_file_with_a_character_map_is_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    model.normalizer_spec.precompiled_charsmap = b"x"
    (tmp_path / "m.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        pieces.read_rules(str(tmp_path / "m.model"))
