round_even(2 * 6371.0088 * asin(sqrt(pow(sin(radians(a.lat - c.latitude) / 2), 2)
  + cos(radians(c.latitude)) * cos(radians(a.lat)) * pow(sin(radians(a.lng - c.longitude) / 2), 2))) * 10000, 0) / 10000
