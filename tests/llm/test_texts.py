"""Scores, tiles, pseudonyms, token ids, fingerprints, archives and secrets on small made-up inputs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorestream.llm import decontamination, fingerprints, pseudonyms, secret_scan, sentencepiece_bpe, toxicity, web_archives
from tests.llm.conftest import made_up_text

KEY = b"a key made up for the tests only"


def test_toxicity_learns_subwords_and_keeps_all_rows(spark, docs):
    insults = ["grumblox", "grumbloxed", "vilefang", "vilefangs"]  # made up, so that no real word is needed
    rows = [(i, made_up_text(i, 40) + (f" {insults[i % 4]}" * 3 if i % 2 else ""), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity_model(labelled.drop("label"), labelled.select("doc_id", "label"))
    unseen = [made_up_text(1000, 40) + " grumbloxing vilefanged grumbloxish", made_up_text(1001, 40)]
    bad, good = model.score(unseen)
    assert bad > 0.5 > good
    scored = toxicity.score_toxicity(docs, model)
    assert scored.count() == docs.count() and scored.where("score is null or score not between 0 and 1").count() == 0
    nothing = toxicity.fit_toxicity_model(labelled.drop("label").limit(0), labelled.select("doc_id", "label"))
    assert 0 <= nothing.score([None])[0] <= 1


def test_no_document_is_dropped_where_labels_teach_nothing(spark, docs, scratch):
    for folder, label in (("none", None), ("toxic", 1)):
        labels = spark.createDataFrame([(i, 1, label) for i in range(20)], "doc_id long, quality int, toxic int")
        docs.write.parquet(f"{scratch}/{folder}/documents.parquet")
        labels.write.parquet(f"{scratch}/{folder}/labels.parquet")
        kept = toxicity.drop_toxic_documents(spark, docs, f"{scratch}/{folder}")
        assert kept.count() == docs.count()


def test_reordered_benchmark_items_are_found(spark, docs, no_docs):
    item = made_up_text(7000, 60)
    words = item.split()
    moved = " ".join(words[30:] + ["between"] + words[:30]).upper().replace(" ", ", ")
    rows = [(1, f"{made_up_text(1, 50)} {moved}"), (2, made_up_text(2, 90)), (3, " ".join(words[:20])), (4, None)]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = decontamination.find_contamination(held, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in found] == [(1, 9, 1.0, 2)]
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_links(docs):
    # Numbers made up for the test; the card and account numbers have valid check digits.
    text = "card 4539578763621486, +1 (212) 555-0123 on 2024-02-29, DE89370400440532013000 or a.b@mail.example"
    other, count = pseudonyms.pseudonymise(text, KEY)
    assert count == 5 and len(other) == len(text)
    card = other.split()[1].rstrip(",")
    assert pseudonyms._luhn_digit(card[:-1]) == card[-1] and card != "4539578763621486"
    assert card in pseudonyms.pseudonymise("again: 4539578763621486", KEY)[0]
    assert pseudonyms.pseudonymise("4539578763621487 on 2023-02-29 from 300.1.1.1", KEY)[1] == 0
    assert sorted(pseudonyms.permute(i, 1000, KEY, "x") for i in range(1000)) == list(range(1000))
    rows = pseudonyms.pseudonymise_documents(docs, KEY)
    assert rows.exceptAll(docs.select("*", F.lit(0).alias("n_replaced")).select(rows.columns)).count() == 0


def test_numbers_next_to_others_are_replaced():
    # Well-known test numbers with valid check digits, next to made-up ones.
    card, account = "4111 1111 1111 1111", "AT61 1904 3002 3457 3201"
    for number, around in [
        (card, "{} 12/26"),
        (card, "{} 123"),
        (card, "7 {}"),
        (card, "123456 {}"),
        (card, "12-{} 99"),
        (card, "AB12 {}"),
        (card, "+1 2125550123 {}"),
        (account, "{} EUR"),
        (account, "{} PAID 2024"),
        (account, "AB12 {} 7"),
        (account.replace(" ", ""), "{} EUR"),
    ]:
        other = pseudonyms.pseudonymise(number, KEY)[0]
        assert other != number
        assert pseudonyms.pseudonymise(around.format(number), KEY) == (around.format(other), 1)
    both = pseudonyms.pseudonymise(f"{card} 12/26/2024", KEY)
    assert both[1] == 2 and "12/26/2024" not in both[0]
    # Rows of small numbers hold no card, though some stretches of them have a valid check digit.
    rows = [" ".join(str(n) for n in range(start, start + 9)) for start in range(10, 90)]
    rows = [row for row in rows if pseudonyms._card(row, KEY) == row]
    assert len(rows) > 50 and not any(pseudonyms.pseudonymise(row, KEY)[1] for row in rows)


def test_token_ids_equal_the_models_and_round_trip(docs):
    from sentencepiece import SentencePieceProcessor

    path = sentencepiece_bpe.model_path()
    model = SentencePieceProcessor(model_file=path)
    rows = sentencepiece_bpe.encode_documents(docs, sentencepiece_bpe.Vocabulary(path), decoded="back").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.token_ids == model.encode(row.text or "") and row.back == (row.text or "")
    encoder = sentencepiece_bpe.Encoder(sentencepiece_bpe.Vocabulary(path))
    odd = ["  a  b ", "日本 😀\0", "don't, won't.", "ab" * 500]
    assert [len(ids) // 4 for ids in encoder.encode(odd)] == [len(model.encode(text)) for text in odd]


@pytest.mark.parametrize("letters", ["a", "ab", "的一是不了人我在", "abcdefghijklmnopqrstuvwxyz0123456789+/"])
def test_long_runs_without_blanks_have_the_models_ids(letters, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = sentencepiece_bpe.model_path()
    model, vocabulary = SentencePieceProcessor(model_file=path), sentencepiece_bpe.Vocabulary(path)
    monkeypatch.setattr(sentencepiece_bpe, "INDEXED_CHARACTERS", 4_000)
    choose = random.Random(7)
    texts = ["".join(choose.choices(letters, k=size)) for size in (199, 200, 201, 5_000, 60_000)]
    texts.append(f"short words {texts[2]} around {texts[3]} it")
    encoded = sentencepiece_bpe.Encoder(vocabulary).encode(texts)
    assert [np.frombuffer(ids, "<i4").tolist() for ids in encoded] == [model.encode(text) for text in texts]


def test_fingerprints_and_block_tables(spark, docs):
    prints = fingerprints.add_fingerprints(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), "doc_id", {"text": "print"})
    by_id = {r.doc_id: r.print for r in prints.collect()}
    assert by_id[3] == by_id[50] and by_id[60] == by_id[61] and by_id[1] != by_id[2]
    values = [sum(1 << (i * k % 63) for k in range(i % 5)) for i in range(60)]
    table = spark.createDataFrame([(v,) for v in values] + [(None,)], "value long")
    got = {(r["query"], r.fingerprint, r.distance) for r in fingerprints.within_radius(table, table, 3).collect()}
    assert got == {(a, b, (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_archives_round_trip(spark, scratch):
    # A made-up archive of version 1 and one of version 2.
    page = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n<p>\r\n\r\nWARC/1.0</p>"
    for version, more in ((1, b""), (2, b" 200 - - 0 made-up.arc")):
        about = b"%d 0 test\nURL IP-address Archive-date\n" % version
        archive = b"filedesc://a.arc 0.0.0.0 20010203 text/plain %d\n%s\n" % (len(about), about)
        for number in range(3):
            body = page if number < 2 else page[:36]
            archive += b"http://x.example/%d %d 192.0.2.1 20010203040506 text/html%s %d\n%s\n" % (version, number, more, len(body), body)
        with open(os.path.join(scratch, f"{version}.arc"), "wb") as file:
            file.write(archive)
    records = web_archives.mark_revisits(web_archives.read_arc(spark, scratch + "/*.arc"), last_by=F.col("url"), min_bytes=1)
    web_archives.write_warc(records, scratch + "/warc")
    rows = {r.url: r for r in web_archives.read_warc(spark, scratch + "/warc").collect()}
    assert len(rows) == 6 and {r.date for r in rows.values()} == {"2001-02-03T04:05:06Z"}
    kept = rows["http://x.example/2 1"]
    assert kept.record_type == "response" and bytes(kept.payload) == b"<p>\r\n\r\nWARC/1.0</p>"
    revisits = [r for r in rows.values() if r.record_type == "revisit"]
    assert len(revisits) == 3 and {r.refers_to for r in revisits} == {kept.record_id}
    assert {r.payload_digest for r in revisits} == {kept.payload_digest}


def test_candidates_without_a_forest_all_count_as_secrets(spark):
    # A made-up password, too short to show any of it.
    docs = spark.createDataFrame([(1, "password = x#1y", "src")], "doc_id long, text string, source string")
    for rows, expected in ((docs, [(1, "…", 0.5, True)]), (docs.limit(0), [])):
        found = secret_scan.add_features(secret_scan.find_candidates(rows, path="source"), secret_scan.common_words(rows))
        model = secret_scan.train_forest(found.withColumn("label", F.lit(1)))
        judged = secret_scan.judge(found, model).select("doc_id", "preview", "probability", "is_secret")
        assert model is None and [tuple(row) for row in judged.collect()] == expected


def test_secrets_are_told_from_long_words(spark):
    def secret(i: int) -> str:  # random digits, no real credential
        return "".join("0123456789abcdef"[hash((i, k)) % 16] for k in range(40))

    rows = [(i, f'set token = "{secret(i)}" here' if i % 2 else f"see {'anotherverylongword' * 2} there", "src") for i in range(120)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, source string")
    found = secret_scan.add_features(secret_scan.find_candidates(docs, path="source"), ["another", "very", "long", "word"])
    assert found.count() == 120
    model = secret_scan.train_forest(found.where("doc_id < 80").withColumn("label", F.col("doc_id") % 2))
    judged = secret_scan.judge(found.where("doc_id >= 80"), model)
    assert judged.where(F.col("is_secret") != (F.col("doc_id") % 2 == 1)).count() == 0


def test_assigned_values_are_candidates(spark):
    key = "Zk3" * 13 + "x"
    # Credentials made up for the test.
    wanted = {
        f"API_KEY={key}": {key},
        f"export TOKEN={key}\n": {key},
        f"GET /v1?api_key={key}&user=me": {key},
        "password: hunter2, then": {"hunter2"},
        '{"db_password": "p@ss w0rd!", "user": "me"}': {"p@ss w0rd!"},
        "DB_PASS=a&b;c!d$\nUSER=me": {"a&b;c!d$"},
        "Server=db;Password=x#1;Timeout=9": {"x#1"},
        "Authorization: Basic bWU6cHc=": {"bWU6cHc="},
        "run --password s3cr&t now": {"s3cr&t"},
        "<password>tr0ub4dor</password>": {"tr0ub4dor"},
        f'secret: "see {key} there"': {key, f"see {key} there"},
        "PASSWORD=\nthe key question: none": set(),
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    found = {i: set() for i in range(len(wanted))}
    for row in secret_scan.find_candidates(docs).collect():
        found[row.doc_id].add(row.candidate)
    assert found == dict(enumerate(wanted.values()))


def test_repeated_secrets_are_listed_at_each_place(spark):
    key = "Zk3" * 13 + "x"  # made up for the test
    text = f"{key} é 😀 example {key}\npassword={key}"
    found = secret_scan.find_candidates(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    starts = [at + 1 for at in range(len(text)) if text.startswith(key, at)]
    assert sorted((r.start, r.candidate) for r in found) == [(start, key) for start in starts]
    for r in found:
        at = r.start - 1
        assert r.before == text[max(at - 40, 0) : at] and r.after == text[at + len(key) :][:40]
