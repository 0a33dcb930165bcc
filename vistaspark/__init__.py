"""Image and face-detection analytics on Spark DataFrames.

Images are rows in Spark's image layout (``origin``, ``height``, ``width``,
``nChannels``, ``mode``, ``data``); every pixel step runs on executors in
Arrow batches, and detections are ordinary rows that can be filtered,
joined and aggregated.
"""

__version__ = "0.1.0"
