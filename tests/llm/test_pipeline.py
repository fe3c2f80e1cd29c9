import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cinelake.llm.tables import SCHEMAS, resolve_tokenizer_path
from cinelake.llm.token_counts import DEFAULT_TOKENIZER
from tests.llm.support import generate_text
from tests.support import create_frame, collect_sorted


def test_pipeline_applies_all_stages_end_to_end(spark):
    benchmark_text = generate_text("soft", 30, "item")
    original_text = generate_text("hard", 3000, "original")
    # The token is a fake test credential.
    secret_template = generate_text("soft", 50, "leaky") + ' token = "{}"'
    texts = {
        1: (generate_text("soft", 80, 1), "soft"),
        2: (original_text, "hard"),
        3: (secret_template.format("9f8e7d6c5b4a39281706f5e4d3c2"), None),
        10: ("1234 5678", "soft"),
        11: (generate_text("east", 40), None),
        20: (original_text.replace(" ", "\n"), "hard"),
        21: (f"{original_text} pfpf", "hard"),
        30: (f"{generate_text('soft', 40, 30)} {benchmark_text.upper()}", "soft"),
    }
    rows = [
        (doc_id, text, lang, "web", len(text)) for doc_id, (text, lang) in texts.items()
    ]
    lake = {
        "documents": create_frame(spark, SCHEMAS["documents"], rows).coalesce(2),
        "benchmark": create_frame(spark, SCHEMAS["benchmark"], [(1, benchmark_text)]),
    }
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, lake).orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    expected = {1: texts[1][0], 2: original_text, 3: secret_template.format("<SECRET>")}
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }


def test_mask_secrets_leaves_clean_documents_unchanged(spark):
    clean_rows = [
        (1, "plain", "en", "web", None),
        (2, "plain", None, None, 99),
        (3, None, "en", "", 4),
    ]
    # The password is a fake test credential.
    docs_df = create_frame(
        spark,
        SCHEMAS["documents"],
        [*clean_rows, (4, "pwd: k7#Vq2!xLm", "en", "web", 15)],
    )
    masked_row = (4, "pwd: <SECRET>", "en", "web", 13)
    assert collect_sorted(corpus_pipeline.mask_secrets(spark, docs_df, {})) == [
        *clean_rows,
        masked_row,
    ]
