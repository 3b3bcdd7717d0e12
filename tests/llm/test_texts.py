"""Text operators against brute force, the tokenizers library and held-out labels, on rows made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinefactor.llm import bitmap, boilerplate, bpe, contamination, jaccard, licenses, pii, quality, secrets

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "the of and river stone light paper window garden letter morning winter music table number silver".split()
ODD = [None, "", " \n\t ", "a", "one two", "x" * 30_000, "same text here twice", "same text here twice", "é ß İ Σ 日本 \x1c   ok"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def test_encoding_equals_the_tokenizers_library(spark):
    rng = random.Random(1)
    parts = [*WORDS, "'s", "'LL", "<|endoftext|>", "<|startoftext|>", "\x1f", "\x85", "!!", "½", "𝔸", "é", "ΑΣ", "42", " ", "\n"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(300)]
    texts += ["".join(rng.choices("abcdething", k=rng.randint(1, 90))) for _ in range(300)]
    library = Tokenizer.from_file(VOCABULARY)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in bpe.encode_and_decode(docs(spark, texts), VOCABULARY, keep_ids=True).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(" ".join(map(str, ids)))
        assert row.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_words_merged_together_are_merged_as_each_alone():
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    draw = random.Random(3)
    # Made-up words, with runs of one letter, where the order of merges matters most.
    words = ["".join(draw.choices("aaenorstthi", k=draw.randint(1, 24))) for _ in range(3000)] + ["a" * n for n in range(1, 60)] + ["é".encode().decode("latin-1")]
    assert vocabulary._merge_together(words) == [vocabulary.merge(word) for word in words]


def test_quality_is_learnt_and_holds_on_unseen_texts(spark):
    good = [prose(i, 60) for i in range(120)]
    bad = [prose(1000 + i, 60).upper().replace(" ", "!! ") for i in range(120)]
    labelled = docs(spark, good + bad).withColumn("quality", (F.col("doc_id") < 120).cast("int"))
    model = quality.train_quality_model(labelled.drop("quality"), labelled.where("doc_id % 2 = 0"))
    scored = quality.score_quality(labelled.where("doc_id % 2 = 1"), model).select("quality", "score").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.95 * len(scored)
    odd = quality.score_quality(docs(spark, ODD), model)
    assert odd.count() == len(ODD) and odd.where("score between 0 and 1").count() == len(ODD)


def test_quality_without_labels_scores_every_text_alike(spark):
    model = quality.train_quality_model(docs(spark, ODD), docs(spark, ODD).withColumn("quality", F.lit(None).cast("int")))
    assert 0 <= model.score("any text") <= 1


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, k, percent):
    rng, texts = random.Random(k), list(ODD)
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 30, 120, 400]))]
        for _ in range(15):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10 ** 6)}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or {tuple(words)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs(spark, texts), k, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 20


def test_edited_passages_are_found_and_other_texts_are_not(spark):
    items = [(i, " ".join(f"q{random.Random(i * 99 + j).randrange(900)}" for j in range(20 + i))) for i in range(30)]
    benchmark = spark.createDataFrame([*items, items[0], (98, None), (99, "too short")], "item_id long, text string")
    texts = list(ODD)
    for i, text in items:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts += [prose(i, 37) + " " + text.upper() + "\n" + prose(i + 1, 9), prose(i, 5) + " " + " ".join(words), prose(i, 80)]
    found = {(r.doc_id, r.item_id): r.edit_distance for r in contamination.find_passages(docs(spark, texts), benchmark).collect()}
    at = len(ODD)
    assert all(found[at + 3 * i, i] == 0 for i in range(30))
    assert sum((at + 3 * i + 1, i) in found for i in range(30)) >= 29
    assert all(i == (doc - at) // 3 and (doc - at) % 3 < 2 for doc, i in found)


def test_passages_with_edits_spread_over_their_characters_are_found(spark):
    rng, texts, items = random.Random(8), [], []
    for i in range(60):
        items.append((i, " ".join("".join(rng.choices("aeionrst", k=rng.randint(2, 9))) for _ in range(15 + i % 45))))
        for share in (0.05, 0.1, 0.15, 0.19):  # typing errors made up for the test
            letters = list(items[-1][1])
            for at in rng.sample(range(len(letters)), int(share * len(letters))):
                letters[at] = rng.choice(["", "x", letters[at] + "y"])
            texts.append(prose(i, 30) + " " + "".join(letters) + " " + prose(i + 1, 30))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_passages(docs(spark, texts), benchmark).collect()}
    assert len(found & {(i, i // 4) for i in range(240)}) >= 236
    assert all(doc // 4 == item for doc, item in found)


def test_edit_distance_equals_the_plain_recurrence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = (bytes(rng.choices(b"abc", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last, row = row, [row[0] + 1]
            for j, y in enumerate(b):
                row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
        assert contamination.edit_distance_within(a, b) == min(row)


def test_lines_of_a_site_are_dropped_by_their_share_of_pages(spark):
    rows = [(i, "a", f"menu\n\nline {i}\nmenu") for i in range(10)] + [(i, "b", "menu\nbody") for i in (20, 21)]
    rows += [(30, None, "menu"), (31, "a", None), (32, "a", "")]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("lines", F.lit("clash"))
    found = {r.doc_id: (r.text, r.lines_dropped, r.lines) for r in boilerplate.drop_boilerplate(pages, max_ratio=0.5).collect()}
    assert found[3] == ("\nline 3", 2, "clash")
    assert found[20] == ("menu\nbody", 0, "clash") and found[30][0] == "menu" and found[31][0] is None and found[32][0] == ""
    assert boilerplate.drop_boilerplate(pages.limit(0)).count() == 0


def test_copies_of_a_document_do_not_make_its_lines_boilerplate(spark):
    story = "\n".join(prose(i, 9) for i in range(4))
    rows = [(i, "a", "menu\n" + (story if i % 3 == 0 else f"line {i}")) for i in range(90)]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    found = {r.doc_id: (r.text, r.lines_dropped) for r in boilerplate.drop_boilerplate(pages).collect()}
    assert found == {i: (text.removeprefix("menu\n"), 1) for i, _, text in rows}


def test_every_license_wording_is_found_inside_text(spark):
    texts = [prose(i, 50) + ".\n" + wording.upper() + "! " + prose(i + 1, 50) for i, (_, wording) in enumerate(licenses.NOTICES)]
    found = licenses.find_licenses(docs(spark, texts + ODD)).collect()
    for i, (name, wording) in enumerate(licenses.NOTICES):
        own = [r for r in found if r.doc_id == i and r.license == name and r.containment == 1]
        assert wording.upper().rstrip(".") in [texts[i][r.start:r.end] for r in own]
    assert all(r.doc_id < len(licenses.NOTICES) for r in found)


def test_licenses_are_named_by_their_most_specific_notice(spark):
    gnu = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    expected = {gnu.format("Lesser ", 3): "LGPL-3.0", gnu.format("Affero ", 3): "AGPL-3.0", gnu.format("Lesser ", 2.1): "LGPL-2.1",
                gnu.format("", 2): "GPL-2.0", "This is licensed under the MIT License.": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
                "// SPDX-License-Identifier: ISC": "ISC", "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
                "This is free and unencumbered software released into the public domain.": "Unlicense", "available under CC0 1.0": "CC0-1.0"}
    found = licenses.find_licenses(docs(spark, list(expected))).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(expected.values()))


def test_each_copy_of_a_license_notice_gives_a_row(spark):
    notice = max((wording for _, wording in licenses.NOTICES), key=len)
    rows = spark.createDataFrame([(i, notice) for i in range(60)] + [(60, f"{notice}. {notice}")], "doc_id long, text string").coalesce(1)
    places = {(r.doc_id, r.start) for r in licenses.find_licenses(rows).where("containment = 1").collect()}
    assert places == {(i, 0) for i in range(61)} | {(60, len(notice) + 2)}


def test_known_personal_data_follows_its_patterns(spark):
    text = "mail a.b@c.de, 10.0.0.256 10.0.0.1, 4111 1111 1111 1111, 4111111111111112 +1 (555) 555-0000"
    row = pii.find_personal_data(docs(spark, [text, *ODD])).where("doc_id = 0").select("*", pii.spans_as_text(F.col("base")).alias("t")).first()
    assert row.t == "email:5:13,ip:26:34,card:36:55,phone:74:91"
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)


def test_context_of_known_data_reveals_unknown_identifiers(spark):
    texts = [f"{prose(i, 5)} reach me at user{i}@mail.example thanks" for i in range(40)]
    texts += [f"{prose(i, 5)} reach me at handle-{i}77x thanks" for i in range(5)] + [f"{prose(i, 5)} part no. item-{i}77x thanks" for i in range(20)]
    found = {r.doc_id: r.t for r in pii.find_personal_data(docs(spark, texts)).select("doc_id", pii.spans_as_text(F.col("spans")).alias("t")).collect()}
    assert all(found[i].startswith("id:") for i in range(40, 45))
    assert not any(found[i] for i in range(45, 65))


def test_discovered_identifiers_reveal_further_ones(spark):
    # Made-up names: the last stands only beside "ticket owner", where no known form of personal data occurs.
    texts = [f"{prose(i, 5)} reach me at user{i}@mail.example thanks" for i in range(60)]
    texts += [f"{prose(i, 5)} {place} handle-{i}77x thanks" for i in range(9) for place in ("reach me at", "ticket owner")]
    texts += [f"{prose(1, 5)} ticket owner handle-z99x thanks", f"{prose(2, 5)} part no. handle-z98x thanks"]
    found = {r.doc_id: r.t for r in pii.find_personal_data(docs(spark, texts)).select("doc_id", pii.spans_as_text(F.col("spans")).alias("t")).collect()}
    assert found[78].startswith("id:") and not found[79]


def test_known_forms_equal_plain_patterns_on_random_strings():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def holds(kind, match):
        digits = [int(c) for c in match if c in "0123456789"]
        if kind == 1:
            return all(int(part) <= 255 for part in match.split("."))
        if kind == 2:
            return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    pick = random.Random(5)
    for alphabet in ("a1@.-", "0125. ", "0123456789 -", "+12 ().-", "a@.+0123456789 -(\u0661\u00e9"):
        for _ in range(4000):
            text = "".join(pick.choices(alphabet, k=pick.randrange(60)))
            wanted = [(m.start(), kind, m.end()) for kind, p in enumerate(plain) for m in re.finditer(p, text) if holds(kind, m[0])]
            assert pii.known_spans(text) == sorted(wanted), text


def test_dictionaries_hold_whole_excerpts_within_their_size(spark):
    texts = docs(spark, [prose(i, 80) for i in range(40)])
    labels = texts.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    for size in (0, 2000, 1 << 20):
        model = quality.train_quality_model(texts, labels, dictionary_bytes=size)
        whole = {prose(i, 80) for i in range(40)}
        for text in model.texts:
            assert len(text) <= size and set(text.decode().split("\n")) - {""} <= whole


def test_secrets_are_told_from_long_words_and_numbers(spark):
    key = hashlib.sha1(b"made up for the test").hexdigest()
    texts = [f'{prose(1, 20)} token = "{key}" {prose(2, 20)}', prose(3, 20) + " incomprehensibilities 4111111111111111", *ODD]
    found = secrets.find_secrets(docs(spark, texts)).collect()
    assert [(r.doc_id, r.secret_sha256) for r in found] == [(0, hashlib.sha256(key.encode()).hexdigest())]


def test_short_passwords_in_settings_and_urls_are_found(spark):
    # All credentials here are made up for the test.
    texts = {'password = "S3cure!Pass"': "S3cure!Pass", "postgres://app:x9$Kq2!z@db.example/main": "x9$Kq2!z", "DB_PASSWORD=t0p#Secr3t;": "t0p#Secr3t",
             "the password: nobody knows it": None, "see http://example.org:8080/a": None}
    found = secrets.find_secrets(docs(spark, [f"{prose(i, 20)} {t} {prose(i + 9, 20)}" for i, t in enumerate(texts)])).collect()
    assert sorted((r.doc_id, r.secret_sha256) for r in found) == [
        (i, hashlib.sha256(s.encode()).hexdigest()) for i, s in enumerate(texts.values()) if s]


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, ODD).limit(0)
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    for result in (bpe.encode_and_decode(none, VOCABULARY), jaccard.near_duplicates(none), contamination.find_passages(none, benchmark),
                   contamination.find_passages(docs(spark, ODD), benchmark.limit(0)), licenses.find_licenses(none),
                   pii.find_personal_data(none), secrets.find_secrets(none)):
        assert result.count() == 0


def test_a_large_group_of_copies_keeps_its_links_to_other_texts(spark):
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base)] * 700 + [" ".join([*base[:i], f"n{i}", *base[i + 1:]]) for i in range(0, 200, 20)] + [prose(1, 60)]
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs(spark, texts)).collect()}
    assert found == {i: 0 if i < 710 else i for i in range(711)}


def test_matching_rows_are_dropped_and_null_keys_stay(spark):
    rows = docs(spark, ["a"] * 500).unionByName(spark.createDataFrame([(None, "b", "c")], "doc_id long, text string, score string"))
    unwanted = spark.createDataFrame([(i,) for i in range(0, 500, 3)] + [(0,), (None,)], "doc_id long")
    left = [r.doc_id for r in bitmap.drop_matching(rows, F.col("doc_id"), unwanted, "doc_id").collect()]
    assert sorted(left, key=str) == sorted([None, *(i for i in range(500) if i % 3)], key=str)
    assert bitmap.drop_matching(rows, F.col("doc_id"), unwanted.limit(0), "doc_id").count() == 501
