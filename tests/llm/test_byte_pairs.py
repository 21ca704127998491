import random

import tiktoken

from strata.llm.byte_pairs import SPLIT_PATTERN, MergeReplay, TextEncoder, decode_ids, encode_texts, rank_file, read_ranks


def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={})


def test_random_text_matches_the_library():
    draw, own = random.Random(3), library()
    texts = ["", "a", "aaaa" * 99, "  \n \n  x", "==" * 333 + "ab", "<|endoftext|>"]
    texts += ["".join(draw.choice("ab cde\n\té'sß=1239 ñ日\U0001f389") for _ in range(draw.randrange(80))) for _ in range(3000)]
    encoder = TextEncoder(MergeReplay(read_ranks(rank_file())), SPLIT_PATTERN)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [own.encode_ordinary(t) for t in texts]


def test_documents_round_trip(docs, no_docs):
    ranks, own = read_ranks(rank_file()), library()
    texts = sorted((str(r["doc_id"]), r["text"] or "") for r in docs.collect())
    got = sorted((str(r["doc_id"]), r["decoded"].decode(), r["ids"]) for r in decode_ids(encode_texts(docs, ranks), ranks).collect())
    assert got == [(i, t, own.encode_ordinary(t)) for i, t in texts]
    assert decode_ids(encode_texts(no_docs, ranks), ranks).count() == 0
