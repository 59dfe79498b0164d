import hashlib
import tempfile

from pyspark.sql import functions as F

from pricelens.llm import chat_format, warc

# Made-up turns: control strings inside texts, unknown and missing roles, ties.
TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "[\\INST] \\ <\\/s> [ROLE=x] $1"),
    (2, 0, "assistant", "first"), (2, 1, "tool [x] y", "[SYS] ? \n"), (2, None, None, None), (3, 0, "system", "be kind"),
    (3, 1, "user", "hi"), (3, 2, "assistant", ""), (4, 0, "user", "a"), (4, 0, "user", "a"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").withColumn(
        "segments", F.lit(1))
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(turns).collect()}
    for conv in (1, 2, 3, 4):
        mine = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in mine)
        trained = "".join(text for _, _, role, text in mine if role == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(mine), sha(said))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), sha(trained))
    assert [got[c]["order_ok"] for c in (1, 2, 3, 4)] == [True, False, True, False]
    assert chat_format.conversation_digests(turns.where("false")).collect() == []


def test_warc_round_trip(spark):
    page = "<p>" + "é" * 80
    pages = [(1, "http://a/x y\r\nZ: 1", page), (2, None, page), (3, "http://b", "short"), (4, "http://c", "short"),
             (5, "", None), (6, "http://é", page), (7, "u", "x\r\n\r\nWARC/1.1\r\n" * 20)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("payload", F.lit(0))
    folder = tempfile.mkdtemp(prefix="warc-", dir="/tmp")
    manifest = warc.write_warc(df, folder, file_bytes=500)
    assert manifest.count() > 1 and manifest.agg({"records": "sum"}).first()[0] == len(pages)
    got = {r["page_id"]: r for r in warc.read_warc(manifest, folder).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if page_id in (2, 6) else ("response", None))
    assert warc.read_warc(warc.write_warc(df.where("false"), folder), folder).collect() == []
