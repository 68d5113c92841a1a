-- What a number looks like in a response, quoted or not.
SELECT '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number_pattern
