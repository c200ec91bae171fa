"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Unless documented otherwise, operators take documents with an integer ``doc_id`` and a ``text``
column and read nothing else, so extra columns never collide with internal ones. Null text is
treated as an empty string, and empty input produces empty output.
"""
