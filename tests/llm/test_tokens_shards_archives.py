"""Token counts, packing, sharding, archives and neighbour search."""

import base64
import gzip
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from corpus_rows import documents, frame
from stationwise.llm import nearest_neighbours, packing, sharding, token_counts, warc


def test_counts_equal_a_unigram_tokenizer(spark):
    """Scores of halves give many ties."""
    pieces = [("▁", -2.0), ("w", -3.0), ("x", -3.0), ("1", -2.5), ("2", -2.5), ("12", -5.0), ("▁w", -5.0), ("▁w1", -7.5), ("2x", -5.5), ("x1", -5.5), ("zz", -1.0), ("é", -4.0), ("aïv", -1.5)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    exact.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    rows = [r for r in documents() if r[0] is not None]
    # Made up: separators that are no white space, and word marks in the text.
    rows += [(1000 + i, t) for i, t in enumerate(["w\x1cx 1\x1f2", "▁w1 w▁w ▁▁ ▁ x▁", "\x1c", "w\u0085x\u00a0x\u200b1\u3000"])]
    want = {i: len(exact.encode(t or "").ids) for i, t in rows}
    assert all(r.n_tokens == want[r.id] for r in token_counts.count_tokens(frame(spark, rows), pieces).collect())


def test_packed_sequences_hold_every_token(spark):
    rows = documents()
    ranks = packing.load_ranks(packing.vocabulary_path())
    exact = Tokenizer.from_file(packing.vocabulary_path(name="byte_bpe_50k.json"))
    pieces = packing.tokenize(frame(spark, rows), ranks, 512)
    packed = packing.pack(pieces, 512).collect()
    texts, places = defaultdict(list), defaultdict(list)
    for r in packed:
        texts[r.id].append((r.piece, r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i, t in dict(rows[:-2]).items():
        found = sorted(texts[i])[:: 2 if i == rows[3][0] else 1]
        assert sum((ids for _, _, ids in found), []) == exact.encode(t or "", add_special_tokens=False).ids + [0]
        assert all(len(ids) == 512 for _, _, ids in found[1:])
    for parts in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    total = sum(r.length for r in packed)
    assert len(places) <= 1.05 * total / 512 + 1
    crc = {(r.id, r.piece): r.ids_crc32 for r in packing.with_checksum(pieces).collect()}
    assert all(crc[r.id, r.piece] == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in packed)
    assert packing.pack(packing.tokenize(frame(spark, []), ranks)).isEmpty()


def test_every_constraint_of_a_sequence_holds():
    lengths = np.sort(np.random.default_rng(2).integers(1, 60, 400))[::-1]
    placed, _ = packing.best_fit(lengths, (100, 3, 4000))
    for b in range(placed.max() + 1):
        inside = lengths[placed == b]
        assert inside.sum() <= 100 and len(inside) <= 3 and (inside**2).sum() <= 4000


def test_shards_are_even_and_keep_equal_texts(spark):
    rows = documents()
    got = sharding.assign_shards(frame(spark, rows), 4).collect()
    assert len(got) == len(rows)
    text, slots, loads = dict(rows), defaultdict(list), defaultdict(int)
    shard_of = defaultdict(set)
    for r in got:
        t = text[r.id] if r.id is not None else rows[-1][1]
        assert r.size == len((t or "").encode()) + 16 and r.text_crc32 == (None if t is None else zlib.crc32(t.encode()))
        shard_of[t].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    heaviest = max(r.size for r in got)
    assert max(loads.values()) - min(loads.values()) <= heaviest
    assert sharding.assign_shards(frame(spark, []), 4).isEmpty()


def test_longest_first_takes_the_least_loaded():
    assert sharding.longest_first([(1, 5), (2, 4), (3, 3), (4, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}


@pytest.mark.parametrize("min_bytes", [0, 100])
def test_archived_pages_read_back(spark, min_bytes):
    html = ["<p>é</p>" * 40, "short", "", None, "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "<p>é</p>" * 40, "short", "<p>é</p>" * 40]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/{i} a\nb", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    got = {int(r.name.rsplit(":", 1)[1]): r for r in warc.archive_pages(pages, min_bytes=min_bytes).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (h or "")) if len(payload) >= min_bytes else i
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last == i else ("revisit", f"urn:page:{last}"))
        assert r.payload == (payload if last == i else None)


def test_members_of_a_normalized_archive(spark, scratch):
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, b"z" * n) for n in (0, 5, 3_000_000)]
    os.mkdir(f"{scratch}/whole")
    with gzip.open(f"{scratch}/whole/one.warc.gz", "wb") as out:
        out.write(b"".join(records))
    assert warc.normalize(spark, f"{scratch}/whole", f"file://{scratch}/members").first().n_records == 3
    archive = open(f"{scratch}/members/one.warc.gz", "rb").read()
    index = [line.split() for line in open(f"{scratch}/members/one.idx")]
    assert [gzip.decompress(archive[int(a) : int(a) + int(n)]) for _, a, n in index] == records


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector many times over
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5020, [0.0] * 24, 1), (5040, [float("nan")] * 24, 1), (5060, [None] * 24, 1), (5080, [1.0], 1)]
    frame_ = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")
    got = defaultdict(list)
    for r in nearest_neighbours.nearest(frame_, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    exact, found = vectors.astype(float), 0
    assert sorted(got) == list(range(0, 1500, 20))
    for q, near in got.items():
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:10]
        assert len(near) == 10 and np.allclose([s for _, s in near], [scores[i] for i, _ in near])
        found += len(set(best) & {i for i, _ in near})
    assert found >= 0.9 * 10 * len(got)
