"""Message classifier: softmax regression on TF-IDF features of words and character n-grams."""
