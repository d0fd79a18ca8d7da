SELECT * FROM delay_features
