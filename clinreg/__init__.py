"""clinreg: regression analytics for labelled numeric tables on Apache Spark.

Profiling, reproducible splitting, least-squares fitting of linear and polynomial
models, evaluation and residual diagnostics, and validated scoring in batch or
with Structured Streaming, all as DataFrame-to-DataFrame operators.
"""

__all__ = ["presets"]
