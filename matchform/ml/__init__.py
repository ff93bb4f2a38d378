"""Model stages on MLlib: encoding, training, selection, evaluation, scoring."""
