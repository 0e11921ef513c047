import numpy as np

from intake.llm.toxicity import LEAST_DEVIATION, LEAST_DOCUMENTS, telling_features


def test_telling_features_count_documents_once():
    random = np.random.default_rng(3)
    labels = (random.random(200) < 0.3).astype(float)
    text = np.repeat(np.arange(200), random.integers(0, 9, 200))
    features = random.integers(10, 40, (len(text), 2)).astype(np.int32)
    features[labels[text] > 0, 1] = 5
    share, expected = labels.mean(), []
    for feature in range(50):
        owners = sorted(set(text[(features == feature).any(axis=1)]))
        off = abs(labels[owners].sum() - share * len(owners)) if owners else 0
        if len(owners) >= LEAST_DOCUMENTS and off >= LEAST_DEVIATION * np.sqrt(share * (1 - share) * len(owners)):
            expected.append(feature)
    assert 5 in expected and telling_features(text, features, labels).tolist() == expected
