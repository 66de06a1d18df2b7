"""Preparation of language-model training data: operators over tables of documents."""
