"""Operators that turn a raw text corpus into language-model training data:
cleaning, classification, near-duplicate removal, decontamination, chat
formatting and sequence packing.

Documents are rows of (doc_id, text, ...).  Every operator reads whole texts,
keeps one key's rows spread over many tasks, and writes intermediate tables to
the cluster's shared checkpoint folder, so a lost executor costs a retry only.
"""
