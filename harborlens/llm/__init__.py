"""Operators for preparing language-model training data. Import the module of the operator you need."""
