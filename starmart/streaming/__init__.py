"""Structured Streaming jobs that incrementally update tables as files and invoice lines arrive.

No job sets a watermark: invoices can be weeks late, retries can arrive at any time, and all must
be processed. Results are independent of arrival order and restarts.
"""
