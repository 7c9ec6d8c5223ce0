list_transform([$measures, is_red::VARCHAR], lambda t: $number_of_t)
