"""ONNX scoring with a two-node model (Gather, ReduceSum) encoded here byte by byte.

The model is made up for the test: it sums per-token weight rows, so its
scores can be worked out by hand.
"""

import struct

import pytest

from lexiflow.operators import onnx_scoring
from lexiflow.operators.evaluate import decode_scores


def _varint(n):
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(num, wire, payload):
    key = _varint((num << 3) | wire)
    if wire == 0:
        return key + _varint(payload)
    return key + _varint(len(payload)) + payload


def _str(num, s):
    return _field(num, 2, s.encode() if isinstance(s, str) else s)


def _value_info(name, elem_type, dims):
    dim_msgs = b"".join(_field(1, 2, _str(2, d) if isinstance(d, str) else _field(1, 0, d)) for d in dims)
    tensor_type = _field(1, 0, elem_type) + _field(2, 2, dim_msgs)
    return _str(1, name) + _field(2, 2, _field(1, 2, tensor_type))


def tiny_model(weights):
    """input_ids[int64, batch×seq] → Gather(W) → ReduceSum(axis 1) → scores[float, batch×classes]."""
    rows, cols = len(weights), len(weights[0])
    raw = b"".join(struct.pack("<f", v) for row in weights for v in row)
    tensor = _field(1, 0, rows) + _field(1, 0, cols) + _field(2, 0, 1) + _str(8, "W") + _str(9, raw)
    gather = _str(1, "W") + _str(1, "input_ids") + _str(2, "g") + _str(4, "Gather")
    axes = _str(1, "axes") + _field(8, 0, 1) + _field(20, 0, 7)
    keep = _str(1, "keepdims") + _field(3, 0, 0) + _field(20, 0, 2)
    reduce = _str(1, "g") + _str(2, "scores") + _str(4, "ReduceSum") + _field(5, 2, axes) + _field(5, 2, keep)
    graph = (_field(1, 2, gather) + _field(1, 2, reduce) + _str(2, "tiny") + _field(5, 2, tensor)
             + _field(11, 2, _value_info("input_ids", 7, ["batch", "seq"]))
             + _field(12, 2, _value_info("scores", 1, ["batch", cols])))
    opset = _str(1, "") + _field(2, 0, 11)
    return _field(1, 0, 6) + _field(7, 2, graph) + _field(8, 2, opset)


def test_scores_and_labels(spark):
    model = tiny_model([[0, 0], [1, 0], [0, 1]])
    df = spark.createDataFrame([(1, [1, 1, 2]), (2, [2])], "row_id BIGINT, input_ids ARRAY<INT>")
    vocab = spark.createDataFrame([("first", 0), ("second", 1)], "intent STRING, label_id INT")
    rows = {r.row_id: r for r in decode_scores(onnx_scoring.score_ids(df, model), vocab).collect()}
    assert rows[1].scores == pytest.approx([2.0, 1.0]) and rows[1].label_id == 0
    assert rows[2].scores == pytest.approx([0.0, 1.0]) and rows[2].predicted == "second"


def test_bundle_end_to_end(spark, tmp_path):
    from lexiflow.plans.models import predict_with_onnx_bundle
    bundle = str(tmp_path / "bundle")
    # [PAD] 0, 'refund' 1, 'track' 2; [UNK] 100, [CLS] 101 and [SEP] 102 carry no weight.
    weights = [[0, 0], [1, 0], [0, 1]] + [[0, 0]] * 100
    (tmp_path / "bundle").mkdir()
    (tmp_path / "bundle" / "model.onnx").write_bytes(tiny_model(weights))
    vocab = [("[PAD]", 0), ("refund", 1), ("track", 2), ("[UNK]", 100), ("[CLS]", 101), ("[SEP]", 102)]
    spark.createDataFrame(vocab, "token STRING, token_id INT").write.parquet(f"{bundle}/tokenizer")
    spark.createDataFrame([("money", 0), ("order", 1)], "intent STRING, label_id INT").write.parquet(f"{bundle}/labels")
    spark.createDataFrame([("model.onnx", 8)], "model_path STRING, max_length INT").write.json(f"{bundle}/manifest")
    msgs = spark.createDataFrame([(1, " Refund refund track "), (2, "track"), (3, "   "), (4, None)],
                                 "row_id BIGINT, instruction STRING")
    got = {r.row_id: r.predicted_intent for r in predict_with_onnx_bundle(spark, msgs, bundle).collect()}
    assert got == {1: "money", 2: "order"}
