"""Preparation of text corpora for language-model training.

Every module holds one operator with its own general interface; ``queries``
applies them to stored tables. Nothing outside this package imports it.
"""
