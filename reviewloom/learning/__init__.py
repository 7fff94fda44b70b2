"""Trainable models: word vectors, taggers, a parser, theme clustering and sentiment classification."""
