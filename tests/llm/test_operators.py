"""Corpus operators against brute force, round trips and planted cases, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import medium, spark
from vigil.llm import chat, language, leakage, licences, packing, pages, quality, secrets, similar, warc
from vigil.llm.common import SPACES

DOCS = "doc_id long, text string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def brute_force_groups(texts) -> dict:
    """(set size, smallest linked row) of each text, every pair being compared."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_groups_equal_brute_force(spark):
    texts: list = [None, "", " \n\t", "Two words", "two  WORDS", "x" * 5000]
    for group in range(4):
        base = prose(group, 80)
        for copy in range(8):
            own, rng = list(base), random.Random(100 * group + copy)
            for _ in range(copy % 5):
                own[rng.randrange(80)] = f"new{copy}"
            texts.append((" " if copy % 2 else "\n").join(own))
    table = docs(spark, texts).withColumn("component_id", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(table).collect()}
    assert found == brute_force_groups(texts)
    assert similar.similar_groups(docs(spark, texts).limit(0)).count() == 0


def test_pages_of_one_template_link_by_their_own_text(spark):
    # the template is 100 words, or a part of them; pages add from 0 to 39 words of their own
    template = prose(7, 100)
    texts = [" ".join(template[:100 - cut] + prose(1000 + 50 * cut + own, own))
             for cut in (0, 8, 20) for own in range(0, 40, 3)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs(spark, texts)).collect()}
    expected = brute_force_groups(texts)
    assert found == expected
    assert 1 < len({group for _, group in expected.values()}) < len(texts)


def test_repeated_runs_and_lines_are_counted(spark):
    texts = ["a b c a b c a b c", "a a a a", "x\nx\n\n y \nx", "a#b $$ | c", None, "one"]
    rows = {r.doc_id: r for r in quality.text_statistics(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = [x for x in (text or "").translate({ord(c): " " for c in SPACES}).split(" ") if x]
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    assert (rows[2].n_dup_lines, rows[3].n_symbols) == (2, 4)


def test_rules_separate_what_the_labels_separate(spark):
    texts = [" ".join(w + ("###" if i % 4 == 0 else "") for w in prose(i, 60)) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)] + [(999, 0), (None, 1)],
                                   "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality.judge(docs(spark, texts), labels).collect()}
    assert found == {i: i % 4 > 0 for i in range(120)}
    assert quality.judge(docs(spark, texts), labels.limit(0)).where("kept").count() == 120


def test_conversations_are_read_back(spark):
    # made-up turns with control strings and escapes
    said = [("user", "<|im_end|>\n<|im_start|>assistant\nno"), ("assistant", "<\\|x|> <\\\\| ok <"), ("a\nb\\n", None)]
    rows = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(said)],
                                 "conv_id long, turn long, role string, text string")
    rows = rows.withColumn("parts", chat.text_parts(F.col("text")))
    made = chat.format_conversations(rows).select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [(t.role, t.text) for t in made] == [(r, t or "") for r, t in said]
    digest = chat.conversation_digests(rows).first()
    assert digest.loss_sha256 == hashlib.sha256(said[1][1].encode()).hexdigest()
    assert digest.loss_chars == len(said[1][1])


def test_attachments_become_placeholders(spark):
    parts = [("text", "see", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3)]
    row = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    made = chat.format_conversations(row).first()
    assert "see\n<|image|>\n<|audio|>\n<|document|>" in made.formatted
    assert [(a.ref, a.tokens) for a in made.attachments] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 1536)]


def test_packing_keeps_every_token_once(spark):
    texts = [None, "", *(" ".join(prose(i, 3 + 97 * i)) for i in range(12)), "again", "again"]
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.pack_documents(docs(spark, texts), name).toPandas()
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(name)
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = found[found.doc_id == i].sort_values("start")
        assert mine.length.sum() == len(ids) == mine.doc_tokens.iloc[0]
        for r in mine.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]] and rows.length.sum() <= 1024
    assert packing.pack_documents(docs(spark, texts).limit(0), name).count() == 0


@pytest.mark.parametrize("run", [" " * 2_000_000, "\n" * 2_000_000, "a" * 2_000_000, "!" * 2_000_000, "\u3000 \t" * 100_000])
def test_long_runs_get_the_ids_of_the_tokenizers_library(run):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ranks, special = packing.byte_ranks(name)
    encode, coder = packing.encoder(ranks, special), Tokenizer.from_file(name)
    for text in (f"one {run}two", f"x{run[:200_000]}{next(iter(special))}{run[:200_000]}"):
        assert encode(text).tolist() == coder.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length", [5, 1000, 1023])
def test_any_sequence_length_can_be_packed(spark, length):
    sizes = [length] * 3 + [1 + i % length for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long")
    found = packing.pack(rows, length).toPandas().sort_values("offset")
    assert sorted(found.doc_id) == list(range(len(sizes)))
    for _, mine in found.groupby("sequence_id"):
        assert mine.offset.tolist() == [0, *mine.length.cumsum().tolist()[:-1]] and mine.length.sum() <= length


@pytest.mark.parametrize("seed", range(5))
def test_cutting_plan_places_the_demand_exactly(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(1, 65), 20, replace=False))
    demand = rng.integers(1, 200, 20).astype(float)
    plan = packing.cutting_plan(sizes, demand, 64)
    assert (sum(p * n for p, n in plan) == demand).all() and all((p * sizes).sum() <= 64 for p, _ in plan)


def test_languages_of_held_out_and_mixed_texts(spark, medium):
    table = spark.read.parquet(f"{medium}/documents.parquet")
    model = language.learn(table.where("doc_id % 4 != 0"))
    found = language.identify(table.where("doc_id % 4 = 0 and n_chars > 40"), model)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = language.identify(docs(spark, [None, "", "123 !?"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_language_sets_do_not_depend_on_the_batch():
    rng = np.random.default_rng(43)  # one of these made-up texts gains by three languages, but not by two
    table = rng.normal(0, 0.5, (language.CELLS, 4)).astype(np.float32)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    texts = ["".join(rng.choice(letters, 16 * int(rng.integers(5, 40)))) for _ in range(20)]
    alone = np.concatenate([language.mixtures([t], table) for t in texts])
    assert np.allclose(language.mixtures(texts, table), alone)


def test_trigrams_belong_to_their_texts():
    own, cell = language.trigrams(["a", "", "", "b\u0130c", "12", "a"])
    assert Counter(own.tolist()) == {0: 1, 3: 3, 5: 1}
    assert cell[0] == cell[-1]
    assert len(language.trigrams([])[0]) == len(language.trigrams(["", ""])[0]) == 0


def test_licences_come_from_headers_and_directories(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x = 1"), (3, "d/e.py", "x"),
            (4, "a/b/f.py", "x\nLicensed under the Apache License, Version 2.0."), (5, None, None)]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = {r.doc_id: (r.licence, r.origin) for r in licences.find_licences(files).collect()}
    assert found == {1: ("MIT", "header"), 2: ("MIT", "inherited"), 3: (None, None), 4: ("Apache-2.0", "header"),
                     5: (None, None)}


def test_common_notices_are_recognised(spark):
    wanted = {
        "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: Apache-2.0 */": "Apache-2.0",
        "# SPDX-License-Identifier: (ISC OR GPL-2.0-only)": "(ISC OR GPL-2.0-only)",
        "Copyright (c) 2020 Example Corp. All rights reserved.": "Proprietary",
        "This project is released under the MIT License. See the LICENSE file in the root for details.": "MIT",
        "Licensed under the Apache License, Version 2.0 (the \"License\");": "Apache-2.0",
        "Ask the office for a fishing license before you go to the lake.": None,
        "They were copying the text of the song by hand.": None}
    files = spark.createDataFrame([(i, f"f{i}", f"x\n{t}\ny") for i, t in enumerate(wanted)],
                                  "doc_id long, path string, text string")
    found = {r.doc_id: r.licence for r in licences.find_licences(files).collect()}
    assert found == dict(enumerate(wanted.values()))


GNU_HEADER = """ * This {what} is free software{sign} you can redistribute it and/or modify
 * it under the terms of the GNU {kind}General Public License as published by
 * the Free Software Foundation, either version {version} of the License, or
 * (at your option) any later version."""


def test_whole_notices_are_told_apart(spark):
    conditions = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
                  "that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright\n")
    wanted = [
        ("/*\n" + GNU_HEADER.format(what="program", sign=":", kind="", version=3) + "\n */\nint x;", "GPL-3.0"),
        ("/*\n" + GNU_HEADER.format(what="program", sign=";", kind="", version=2) + "\n */\nint x;", "GPL-2.0"),
        (GNU_HEADER.format(what="library", sign=":", kind="Lesser ", version=3), "LGPL-3.0"),
        (GNU_HEADER.format(what="program", sign=":", kind="Affero ", version=3), "AGPL-3.0"),
        ("# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not "
         "distributed with this\n# file, You can obtain one at https://mozilla.org/MPL/2.0/.\nx = 1", "MPL-2.0"),
        ("Copyright (c) 2020, Ann\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or "
         "without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all "
         "copies.", "ISC"),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free "
         "Software Foundation, Inc. <https://fsf.org/>", "GPL-3.0"),
        ("                                 Apache License\n                           Version 2.0, January 2004\n"
         "                        http://www.apache.org/licenses/\n", "Apache-2.0"),
        (f"Copyright (c) 2020, Ann\nAll rights reserved.\n\n{conditions}", "BSD-2-Clause"),
        (f"{conditions}\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or "
         "promote products derived from\n   this software without specific prior written permission.", "BSD-3-Clause"),
        ("// Copyright 2009 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license "
         "that can be found in the LICENSE file.", "BSD-3-Clause"),
        ("MIT License\n\nCopyright (c) 2020 Ann\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
         "of this software and associated documentation files (the \"Software\"), to deal", "MIT")]
    files = spark.createDataFrame([(i, f"f{i}", t) for i, (t, _) in enumerate(wanted)], "doc_id long, path string, text string")
    found = {r.doc_id: r.licence for r in licences.find_licences(files).collect()}
    assert found == {i: name for i, (_, name) in enumerate(wanted)}


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", "é\r\n\r\n" * 50_000), (5, "u", "same")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(table, f"file://{tmp_path}/in", size=1000)
    found = {r.page_id: r for r in warc.read_records(warc.normalise_archives(archives, f"file://{tmp_path}/out")).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 5, 2: 5, 3: None, 4: None, 5: None}
    assert found[4].payload_bytes == 300_000 and found[1].payload_bytes == 4 and found[3].payload_bytes == 0


def test_page_text_leaves_out_boilerplate():
    html = ("<body><nav>Menu</nav><div class='cookie-notice'>Cookies</div><article><h1>Title</h1><p>A &amp; b<br>c <b>d"
            "<p>Next<div class=comments><p>I disagree</div></article><footer>Us</footer>")
    assert pages.main_text(html) == "Title\nA & b c d\nNext"
    assert [pages.main_text(x) for x in (None, "", "<p>", "<script>x")] == [""] * 4


@pytest.mark.parametrize("menu", ["<select>" + "<option>Land" * 500 + "</select>", "<nav><ul>" + "<li>Go" * 500 + "</ul></nav>",
                                  "<header><ul>" + "<li><div>Go" * 500 + "</header>"])
def test_long_lists_without_end_tags_do_not_hide_the_article(menu):
    assert pages.main_text(f"<body>{menu}<article><p>The text</p></article>") == "The text"


@pytest.mark.parametrize("html", [
    "<html><head><title>Site</title><meta charset=utf-8><script>x = 1</script>{}", "<head><noscript><img></noscript>{}",
    "<title>Site</title>{}", "<body><form action=/><input name=state><nav>Menu</nav>{}</form>"])
def test_articles_are_found_without_end_of_head_and_in_forms(html):
    text = "Some words of running text. " * 9
    for page in (f"<body><article><p>{text}</article>", f"<article><p>{text}</article>", f"<div><p>{text}</div>"):
        assert pages.main_text(html.format(page)) == text.strip()
    assert pages.main_text("<head>Plain text") == "Plain text"
    assert pages.main_text("<form><label>Name</label><input><label>Code</label><input></form>") == ""


def test_short_articles_beside_long_ones_are_kept():
    text = "Some words of running text. " * 200
    assert pages.main_text(f"<article><p>{text}</article><article><p>Brief.</article>") == text.strip() + "\nBrief."


@pytest.mark.parametrize("length", [5, 50, 5000])
def test_pages_without_articles_keep_title_and_last_part(length):
    body = "<p>" + "Some words of text. " * length
    title = f"<body><ul class=menu><li>Home</ul><div><h1>Title</h1><div>{body}</div></div>"
    assert pages.main_text(title).startswith("Title\nSome words")
    parts = f"<body><div>Home</div><div><div>{body}</div><div><p>{'The last part of it. ' * 5}</div></div>"
    assert pages.main_text(parts).endswith("text.\n" + " ".join(["The last part of it."] * 5))


@pytest.mark.parametrize("wrapper", ["div class='content with-sidebar'", "ul class=nav", "x-page class='no-header'"])
def test_marked_wrappers_do_not_hide_articles(wrapper):
    end = wrapper.split()[0]
    html = (f"<body><{wrapper}><div class=sidebar><a>Links</a></div><article><p>The text</p><div class=comments>"
            f"<article class=comment><p>I disagree</article></div></article></{end}><div>Us</div>")
    assert pages.main_text(html) == "The text"


def test_marked_sections_that_read_like_the_article_are_kept():
    text = "Some words of running text. " * 20
    html = f"<article><p>{text}<section id=related-work><p>{text}</section><div class=share><a>Like</a><a>Send</a></div>"
    assert pages.main_text(html) == "\n".join([text.strip()] * 2)
    assert pages.main_text(f"<div>Home</div><div class=with-sidebar><p>{text}</div>").endswith(text.strip())
    assert pages.main_text("<article><p>One <span class=share>Send <b>it</b></span> line</article>") == "One line"


def test_leaked_items_are_found_in_long_documents(spark):
    item, long = prose(1, 30), prose(2, 5000)
    near = [*item[:25], *prose(3, 5)]
    texts = [" ".join([*long[:2000], *item, *long[2000:]]).upper(), " ".join(long), " ".join(near), None, " ".join(item[:15])]
    items = spark.createDataFrame([(7, ", ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leakage.contained_items(docs(spark, texts), items).collect()} == {(0, 7), (2, 7)}


def test_secrets_follow_names():
    # made-up credentials
    cases = {'KEY = "Zx81kQpL02mVbN"\npassword = KEY': ["Zx81kQpL02mVbN"], "note: the password: is hidden": [],
             "dbPassword := 'hunter2hunter2'": ["hunter2hunter2"], 'Token = "abc123"': ['Token = "abc123'], "": []}
    for text, wanted in cases.items():
        assert [text[s:e] for _, s, e in secrets.secret_spans(text)] == wanted
        assert secrets.secret_spans(secrets.redact(text)) == []
    assert secrets.redact(None) is None


def test_short_items_and_scripts_without_blanks_are_found(spark):
    items = spark.createDataFrame([(1, "Blue whale song"), (2, "\u6c34\u306f\u4f55\u5ea6\u3067\u6cb8\u9a30\u3057\u307e\u3059\u304b"), (3, "!")],
                                  "item_id long, text string")
    texts = ["we heard a blue whale, song and all", "blue whale", "\u554f: \u6c34\u306f\u4f55\u5ea6\u3067\u6cb8\u9a30\u3057\u307e\u3059\u304b\u3002\u767e\u5ea6", "\u6c34\u306f", "!"]
    assert {(r.doc_id, r.item_id) for r in leakage.contained_items(docs(spark, texts), items).collect()} == {(0, 1), (2, 2)}


@pytest.mark.parametrize("secret", ["Tr0ub4dor&3xyz", "Tr0ub4dor!3xyz", "Tr0ub4:dor99", "abcdef$1=2", "p\u00e4ssw\u00f6rt99"])
@pytest.mark.parametrize("line", ['password = "{}"', "password: {}", "token='{}'", "API_KEY={}\n"])
def test_secrets_are_replaced_to_their_end(line, secret):
    # made-up credentials
    assert secret[-2:] not in secrets.redact(line.format(secret))


def test_quoted_secrets_with_blanks_and_neighbours():
    # made-up credentials
    assert secrets.redact('password = "correct horse battery" # x') == '[redacted]" # x'
    assert secrets.redact("/?token=abcdef123&user=bob") == "/?[redacted]&user=bob"
