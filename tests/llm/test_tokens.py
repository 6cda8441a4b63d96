import random

from kerbside.llm.tokens import load_vocabulary
from tests.llm.samples import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *"ab'stlre  \n\n\t\r.,!?1-é日\x0b\x1c\x85\xa0\u2003\u3000“😀\0",
    "'ll",
    "<|endoftext|>",
]


def test_fast_path_matches_tokenizer_ids(vocabulary, ids_of):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(10_000)
        ),
        *(f"a{char}'s 1{char}\n\n{char}" for char in map(chr, range(0x3100))),
    ]

    encoded = vocabulary.encode([text.encode() for text in texts])

    assert vocabulary.quick.value is not None
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    vocabulary = load_vocabulary(spark, "word_bpe_49k.json", end_id=70_000)
    text = "Hello,   World!\nAgain."

    [ids] = vocabulary.encode([text.encode()])

    expected = vocabulary.tokenizer.value.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == [*expected, 70_000]
