"""The jobs over a folder of tables: their columns on small tables, and the whole corpus pipeline."""

from __future__ import annotations

import sys
from pathlib import Path

import brute
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from feira.llm import jobs

ITEM = "seven wise owls sat on the old barn roof and counted every single passing grey cloud"
#: Contacts and keys made up for the test.
PRIVATE = "mail ann@mail.example or +49 30 1234567, host 10.0.0.1, token=abcdefghijkl0123 and deadbeefdeadbeef"


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    texts = [t for _, t in rows] + [f"so {ITEM.upper()} here", f"{ITEM} {ITEM}", PRIVATE, PRIVATE + "!"]
    docs = [(k, t, ["en", "pt", None][k % 3]) for k, t in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id bigint, text string, lang string"),
        "benchmark": ([("owls", ITEM), ("other", "no such words anywhere")], "item_id string, text string"),
        "labels": ([(k, k % 2, int(k % 5 == 0)) for k in range(0, len(docs), 2)], "doc_id bigint, quality int, toxic int"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return str(root), docs, tables["labels"][0]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_columns_of_each_job(spark, folder):
    root, docs, marks = folder
    pairs = [(k, t) for k, t, _ in docs]
    repeats = brute.repeats([(k, t or "") for k, t in pairs])
    for k, r in by_id(jobs.remove_repeats(spark, root)).items():
        assert (r.n_words, r.n_removed, r.kept_sha256) == repeats[k]
    prints = {k: brute.simhash(t) for k, t in pairs}
    groups = brute.components(prints)
    for k, r in by_id(jobs.group_near_duplicates(spark, root)).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[k]:016x}", groups[k])
    items = brute.benchmark(pairs, [("owls", ITEM), ("other", "no such words anywhere")])
    for k, r in by_id(jobs.find_benchmark_text(spark, root)).items():
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == items[k]
    for k, r in by_id(jobs.find_personal_data(spark, root)).items():
        found = brute.personal(docs[k][1])
        assert r.base_sha256 == brute.sha(",".join(found))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(f.startswith(x) for f in found) for x in ("email", "ip", "card", "phone")]
    for k, r in by_id(jobs.find_secrets(spark, root)).items():
        found = brute.secrets(docs[k][1])
        assert r.base_sha256 == brute.sha(",".join(found))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(f.startswith(x) for f in found) for x in ("assign", "access", "hex")]
    assert {tuple(r) for r in jobs.audit_filters(spark, root).collect()} == brute.filter_audit(docs, marks)
    for k, r in by_id(jobs.encode_subwords(spark, root)).items():
        assert r.decoded_sha256 == brute.sha(docs[k][1] or "") and r.n_tokens >= 2


def test_pipeline_keeps_clean_documents_and_packs_them(spark, folder):
    root, docs, _ = folder
    packed = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in packed}
    owls = {k for k, t, _ in docs if t and ITEM in t.lower()}
    assert len(owls) == 2 and not kept & owls
    groups = brute.components({k: brute.simhash(t) for k, t, _ in docs})
    assert len({groups[k] for k in kept}) == len(kept) > 20
    for r in packed:
        assert r.length == len(r.ids) <= 2048


def test_pipeline_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
