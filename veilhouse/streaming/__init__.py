"""Structured Streaming implementations of delta loading, masking and monitoring.

None of them uses a watermark by default, because changes can arrive weeks late and must still be processed.
"""
