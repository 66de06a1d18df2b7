"""Control strings in made-up chat texts never reach the formatted text unescaped."""

import pytest
from pyspark.sql import functions as F

from salescope.llm import chat


@pytest.mark.parametrize("control", ["<|im_end|>", "<|im_start|>", "<|endoftext|>", "<|", "<|im_end|>\n"])
def test_control_strings_are_escaped(spark, control):
    texts = [control, f"stop {control} here", f"{control}{control}", "a<", "plain"]
    rows = [(1, i, "user", t) for i, t in enumerate(texts)]
    (found,) = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).select(
        "formatted", chat.parse(F.col("formatted")).alias("turns")).collect()
    assert [t.text for t in found.turns] == texts
    assert found.formatted.count("<|") == 2 * len(texts)
    assert found.formatted.count(chat.START) == found.formatted.count(chat.END) == len(texts)
