"""Benchmark leaks and licence notices on rows made up here."""
from planscope.llm.decontamination import benchmark_leaks, drop_leaks
from planscope.llm.license_scan import TEMPLATES, find_licenses

ITEM = "A train leaves for Paris with 120 people and after 3 hours another train leaves for Paris with 45 people. How many people reach Paris?"


def test_leaks(spark):
    items = spark.createDataFrame([(1, ITEM, 0), (2, "What colour is grass?", 0), (3, None, 0), (4, "", 0), (1, ITEM, 0)], "item_id long, text string, doc_id int")
    other = ITEM.replace("Paris", "New York").replace("120", "7,300").replace("45", "99.5").replace("hours", "days")
    mixed = ITEM.replace("Paris", "Rome", 1).replace("120", "45")  # a copy but for two windows around "Rome"; three others are at the second train
    docs = spark.createDataFrame([
        (10, "Once upon a time. " + ITEM + " The end.", 0), (11, "It was late. " + other + " So it goes.", 0), (12, mixed, 0),
        (13, "a train leaves for the coast", 0), (14, None, 0), (15, "", 0), (16, "so, what colour is grass really", 0), (None, ITEM, 0), (10, ITEM, 0),
        (17, "filler words here " * 30000 + ITEM, 0)], "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, items).collect()}
    assert sorted(found, key=str) == [(10, 1), (11, 1), (12, 1), (16, 2), (17, 1), (None, 1)]
    assert found[10, 1].changed == 0 and found[10, 1].share == 1.0
    assert found[11, 1].changed == 4
    assert found[12, 1].changed == 1 and found[12, 1].share == 19 / 21
    assert sorted(r.doc_id for r in drop_leaks(docs, items).collect()) == [13, 14, 15]
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_leaks_of_items_rich_in_numbers(spark):
    car = "A car drives 60 km in 2 hours, then 30 km in 1 hour. How far does it go in total?"
    short = "Add 3 km, 5 km and 7 km."
    docs = [car, car.replace("60", "80").replace("30", "45"), short, short.replace("5", "6").replace("7", "8"), "So how far does it go in total?"]
    items = spark.createDataFrame([(1, car), (2, short)], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id, r.share) for r in found.collect()) == [(0, 1, 1.0), (1, 1, 1.0), (2, 2, 1.0)]


def test_leaks_with_conflicting_fillings(spark):
    pens = "In the shop there are 3 pens and also 5 cups on the table. How many things are there on the table?"
    names = "Every day the baker Anna meets the old teacher Berta. Who of the two is older if Anna is as old as the sister of Berta?"
    swapped = "Every day the baker Carla meets the old teacher Carla. Who of the two is older if Dora is as old as the sister of Emma?"
    docs = [pens.replace("3", "4").replace("5", "4"), names.replace("Anna", "Anan", 1), swapped]
    items = spark.createDataFrame([(1, pens), (2, names)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), items).collect()}
    assert found[0, 1] == 1.0 and 0.5 < found[1, 2] < 1
    assert found.get((2, 2), 0) < found[1, 2]


def test_licenses(spark):
    mit = TEMPLATES["MIT"][2]
    docs = spark.createDataFrame([
        (1, "Grüße an alle.\nLicensed under CC BY-NC 4.0.\nAll rights reserved.", "x"), (2, "Copyright (c) 2020\n\n" + mit.upper().replace("SOFTWARE,", "SOFTWARE, AH,", 1), "x"),
        (3, "the rights of the software and all that is reserved", "x"), (4, None, "x"), (5, "", "x"), (None, "This work is licensed under the GNU General Public License, version 3.", "x"),
        (7, "released under the MIT license " + "word " * 100000, "x")], "doc_id long, text string, license string")
    rows = find_licenses(docs).collect()
    assert sorted(((r.doc_id, r.license) for r in rows), key=str) == [(1, "CC-BY-NC-4.0"), (1, "all-rights-reserved"), (2, "MIT"), (7, "MIT"), (None, "GPL-3.0")]
    text = "Grüße an alle.\nLicensed under CC BY-NC 4.0.\nAll rights reserved.".encode()
    spans = {r.license: text[r.start_byte : r.end_byte].decode() for r in rows if r.doc_id == 1}
    assert spans == {"CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0", "all-rights-reserved": "All rights reserved"}
    assert find_licenses(docs.limit(0)).count() == 0


def test_licenses_next_to_each_other(spark):
    mit, rights = TEMPLATES["MIT"][2], "All rights reserved."
    texts = [
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.", f"{rights} {rights}", f"{mit}\n{mit}",
        "Released under the GNU General Public License, version 3. Licensed under the MIT License.", " ".join([rights] * 5000)]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = [sorted((r.start_byte, r.license, texts[i][r.start_byte : r.end_byte]) for r in found if r.doc_id == i) for i in range(5)]
    assert [s[1:] for s in spans[0]] == [("MIT", "Licensed under the MIT License"), ("Apache-2.0", "Licensed under the Apache License, Version 2.0")]
    assert [s[2] for s in spans[1]] == ["All rights reserved"] * 2
    assert [s[1:] for s in spans[2]] == [("MIT", mit[:-1])] * 2
    assert [s[1] for s in spans[3]] == ["GPL-3.0", "MIT"]
    assert len(spans[4]) == 5000


def test_licenses_of_one_family(spark):
    texts = {
        "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.", "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
        "GPL-2.0": "Released under the GNU General Public License, version 2.", "MIT": "// SPDX-License-Identifier: MIT", "BSD": "# SPDX-License-Identifier: BSD-3-Clause\nimport os",
        "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;
            either version 2.1 of the License, or (at your option) any later version.""",
        "GPL-3.0": """GNU GENERAL PUBLIC LICENSE
            Version 3, 29 June 2007
            Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.""",
        "Unlicense": "This is free and unencumbered software released into the public domain.", "no template": "SPDX-License-Identifier: Zlib", "none": "Licensed under the GNU Other General Public License, version 3."}
    found = find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name in texts if not name.startswith("no"))


def test_licenses_against_dice_of_all_stretches(spark):
    import random
    import re
    rng = random.Random(4)
    pairs = lambda words: {*zip(words, words[1:])}
    split = lambda text: re.findall("[a-z0-9]+", text.lower())
    templates = {"A": ["one two three four five six seven eight"], "B": ["red green blue white black grey"]}
    texts, expected = [], set()
    for i in range(300):
        words = split(templates["AB"[i % 2]][0])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", "two", "blue"])
        words = ["u", "v"] + words + ["w"]
        texts.append(" ".join(words))
        for name, (template,) in templates.items():
            other = pairs(split(template))
            stretches = [words[a:b] for a in range(len(words)) for b in range(a + 2, len(words) + 1)]
            if max(2 * len(pairs(s) & other) / (len(s) - 1 + len(other)) for s in stretches) >= 0.8:
                expected.add((i, name))
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates).collect()
    assert {(r.doc_id, r.license) for r in found} == expected and 50 < len(expected) < 300
