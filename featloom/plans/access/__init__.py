"""Access request jobs on categorical features: encoding, cross-validation folds and an approval model."""
