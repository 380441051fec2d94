"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with its own general interface; ``jobs``
applies them to whole tables.
"""
