"""The five domains built from the operators: food, hotel, rental, movies and sales."""
